-- Pooled deviation of repeated measurements from their specimen's mean; exact repeats count once.
WITH long AS (
    SELECT id, feature, value
    FROM (UNPIVOT (SELECT id, COLUMNS('_(mean|se|worst)$') FROM (SELECT DISTINCT * FROM specimens))
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE isfinite(value)
),
each AS (SELECT id, feature, count(*) AS n, var_pop(value) * count(*) AS ssq FROM long GROUP BY id, feature HAVING count(*) > 1)
SELECT feature, count(*) AS n_ids, CAST(sum(n) AS BIGINT) AS n_values, sqrt(sum(ssq) / (sum(n) - count(*))) AS within_std
FROM each GROUP BY feature
