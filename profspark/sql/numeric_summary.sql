-- Mode, median, mean, sample variance and quartiles of id and every measure.
WITH long AS (
    SELECT u.feature, u.value + 0.0 AS value
    FROM (UNPIVOT (SELECT CAST(id AS DOUBLE) AS id, COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS(*) INTO NAME feature VALUE value) u
    WHERE NOT isnan(u.value)
),
stats AS (
    SELECT feature, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
    FROM long GROUP BY feature
),
mode AS (
    SELECT feature, first(value ORDER BY c DESC, value) AS mode
    FROM (SELECT feature, value, count(*) AS c FROM long GROUP BY feature, value)
    GROUP BY feature
)
SELECT fd.feature_name AS feature, fd.position, coalesce(s.n, 0) AS n, m.mode, s.median, s.mean,
       s.variance, s.q25, s.q50, s.q75
FROM feature_dictionary fd
LEFT JOIN stats s ON s.feature = fd.feature_name
LEFT JOIN mode m ON m.feature = fd.feature_name
WHERE fd.position = 1 OR fd.position >= 3
ORDER BY fd.position
