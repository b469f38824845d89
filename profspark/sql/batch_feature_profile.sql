-- Per batch and measure: count, missing cells, mean, std, min and max.
WITH present AS (
    SELECT batch_id, feature, value
    FROM (UNPIVOT (SELECT batch_id, COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE NOT isnan(value)
),
batch_rows AS (SELECT batch_id, count(*) AS r FROM specimens GROUP BY batch_id)
SELECT p.batch_id, p.feature, count(*) AS n, any_value(b.r) - count(*) AS n_missing,
       avg(p.value) AS mean, stddev_pop(p.value) AS std, min(p.value) AS min, max(p.value) AS max
FROM present p JOIN batch_rows b USING (batch_id)
GROUP BY p.batch_id, p.feature
