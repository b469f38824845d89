-- Uncorrected excess kurtosis of every measure.
WITH long AS (
    SELECT u.feature, fd.position, u.value + 0.0 AS value
    FROM (UNPIVOT (SELECT COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS(*) INTO NAME feature VALUE value) u
    JOIN feature_dictionary fd ON fd.feature_name = u.feature
    WHERE NOT isnan(u.value)
),
moments AS (
    SELECT feature, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance,
           stddev_pop(value) AS std,
           CASE WHEN max(value) > min(value)
                THEN avg(power(value - m, 3)) / power(avg(power(value - m, 2)), 1.5) END AS skewness,
           CASE WHEN max(value) > min(value)
                THEN avg(power(value - m, 4)) / power(avg(power(value - m, 2)), 2) - 3 END AS kurtosis
    FROM (SELECT feature, value, avg(value) OVER (PARTITION BY feature) AS m FROM long)
    GROUP BY feature
),
quant AS (
    SELECT feature, count(*) AS n,
           quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           quantile_cont(value, 0.95) AS p95
    FROM long GROUP BY feature
),
mode AS (
    SELECT feature, first(value ORDER BY c DESC, value) AS mode
    FROM (SELECT feature, value, count(*) AS c FROM long GROUP BY feature, value)
    GROUP BY feature
)
SELECT f.feature, moments.kurtosis
FROM (SELECT feature_name AS feature, position FROM feature_dictionary WHERE position >= 3) f
LEFT JOIN moments USING (feature)
LEFT JOIN quant USING (feature)
LEFT JOIN mode USING (feature)
ORDER BY f.position
