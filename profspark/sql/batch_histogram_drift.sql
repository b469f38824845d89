-- Distance of each batch's 30-bin histogram from the whole table's, and whether it is beyond chance.
WITH long AS (
    SELECT batch_id, feature, value
    FROM (UNPIVOT (SELECT batch_id, COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE isfinite(value)
),
rng AS (
    SELECT feature, min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS lo,
           max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS hi
    FROM long GROUP BY feature
),
edges AS (SELECT feature, i, lo + i * ((hi - lo) / 30) AS e FROM rng, range(0, 30) t(i)),
binned AS (SELECT l.batch_id, l.feature, e.i AS b FROM long l ASOF JOIN edges e ON l.feature = e.feature AND l.value >= e.e),
batch AS (SELECT batch_id, feature, count(*) AS n FROM binned GROUP BY ALL),
counts AS (SELECT batch_id, feature, b, count(*) AS c FROM binned GROUP BY ALL),
whole AS (SELECT feature, b, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share FROM binned GROUP BY feature, b),
dist AS (
    SELECT batch_id, feature, n, sum(abs(coalesce(c, 0) / n - share)) / 2 AS d
    FROM batch JOIN whole USING (feature) LEFT JOIN counts USING (batch_id, feature, b)
    GROUP BY ALL
)
SELECT batch_id, feature, n, d AS distance, d > greatest(0.05, sqrt(29 / n) / 2 + sqrt(ln(10000) / (2 * n))) AS flagged
FROM dist
