-- Share of benign-malignant pairs in which the malignant value is larger, from ranks; ties count one half.
WITH long AS (
    SELECT diagnosis, position, feature, value
    FROM (UNPIVOT (SELECT diagnosis, COLUMNS('_(mean|se|worst)$') FROM specimens WHERE diagnosis IN ('B', 'M'))
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    JOIN feature_dictionary ON feature_name = feature
    WHERE NOT isnan(value)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS r
    FROM long
),
sums AS (
    SELECT feature, position, count(*) FILTER (diagnosis = 'B') AS n_b, count(*) FILTER (diagnosis = 'M') AS n_m,
           sum(r) FILTER (diagnosis = 'M') AS r_m
    FROM ranked GROUP BY feature, position
),
auc AS (SELECT *, CASE WHEN n_b > 0 AND n_m > 0 THEN (r_m - n_m * (n_m + 1) / 2) / n_b / n_m END AS auc FROM sums)
SELECT feature, n_b, n_m, auc,
       CAST(row_number() OVER (ORDER BY abs(auc - 0.5) DESC NULLS LAST, position) AS INTEGER) AS rank
FROM auc
