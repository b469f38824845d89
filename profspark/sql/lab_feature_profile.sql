-- Per sending lab and measure: count, mean, median and population std.
WITH rows AS (
    SELECT s.*, l.lab_code AS lab, l.lab_name AS lab_label
    FROM specimens s
    LEFT JOIN batches b ON b.batch_id = s.batch_id
    LEFT JOIN labs l ON l.lab_code = upper(trim(b.lab_code))
),
long AS (
    SELECT lab, lab_label, feature, value
    FROM (UNPIVOT (SELECT lab, lab_label, COLUMNS('_(mean|se|worst)$') FROM rows)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE NOT isnan(value)
)
SELECT lab AS lab_code, lab_label AS lab_name, feature, count(*) AS n, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, stddev_pop(value) AS std
FROM long GROUP BY lab, lab_label, feature
