-- Closeness to a normal shape from skewness and excess kurtosis.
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
)
SELECT feature, skewness, kurtosis, CASE WHEN abs(skewness) < 0.5 AND abs(kurtosis) < 0.5 THEN 'close to normal'
         WHEN abs(skewness) < 1.0 AND abs(kurtosis) < 1.0 THEN 'moderately similar to normal'
         ELSE 'differs from normal' END AS normality_description FROM moments
