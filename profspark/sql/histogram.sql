-- 30 equal-width bins of every measure over its own range, empty bins included.
WITH long AS (
    SELECT u.feature, fd.position, u.value + 0.0 AS value
    FROM (UNPIVOT (SELECT COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS(*) INTO NAME feature VALUE value) u
    JOIN feature_dictionary fd ON fd.feature_name = u.feature
    WHERE NOT isnan(u.value)
),
rng AS (
    SELECT feature,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM long GROUP BY feature
),
b0 AS (
    SELECT l.feature, l.value, r.lo, r.hi, (r.hi - r.lo) / 30 AS w,
           least(CAST(floor((l.value - r.lo) / (r.hi - r.lo) * 30) AS INTEGER), 29) AS b
    FROM long l JOIN rng r USING (feature)
),
b1 AS (
    SELECT feature, value, lo, hi, w,
           CASE WHEN value < lo + b * w THEN b - 1 ELSE b END AS b
    FROM b0
),
b2 AS (
    SELECT feature,
           CASE WHEN b < 29 AND value >= lo + (b + 1) * w THEN b + 1 ELSE b END AS b
    FROM b1
),
counts AS (SELECT feature, b, count(*) AS c FROM b2 GROUP BY feature, b),
grid AS (SELECT feature, lo, hi, CAST(i AS INTEGER) AS b FROM rng, range(0, 30) t(i))
SELECT g.feature, g.b AS bin, g.lo + g.b * ((g.hi - g.lo) / 30) AS lower,
       CASE WHEN g.b = 29 THEN g.hi ELSE g.lo + (g.b + 1) * ((g.hi - g.lo) / 30) END AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.b = g.b
