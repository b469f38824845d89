-- Pearson's coefficient of every pair of measures over the rows that have both.
WITH cells AS (
    SELECT r, position, feature, value
    FROM (UNPIVOT (SELECT row_number() OVER () AS r, COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    JOIN feature_dictionary ON feature_name = feature
    WHERE isfinite(value)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.r = b.r AND a.position < b.position
GROUP BY a.feature, b.feature
