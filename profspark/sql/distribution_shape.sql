-- Quartiles, spread, moments and shape labels of every measure with values.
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
shape AS (
    SELECT q.feature, q.q25 AS q1, q.q75 AS q3, q.q75 - q.q25 AS iqr, q.q50 AS median,
           m.mean, m.std, m.skewness, m.kurtosis,
           (q.q75 - q.q25) / nullif(q.p95 - q.p05, 0) AS iqr_ratio
    FROM quant q JOIN moments m USING (feature)
)
SELECT feature, q1, q3, iqr, median, mean, std, skewness, kurtosis,
       CASE WHEN abs(skewness) < 0.5 THEN 'symmetric'
         WHEN skewness > 0.5 THEN 'right tail longer (positive skewness)'
         ELSE 'left tail longer (negative skewness)' END AS tail_description,
       CASE WHEN iqr_ratio > 0.5 THEN 'large (more than 50% of interquartile range)'
         WHEN iqr_ratio > 0.3 THEN 'medium (30-50% of interquartile range)'
         ELSE 'small (less than 30% of interquartile range)' END AS iqr_description,
       CASE WHEN abs(skewness) < 0.5 AND abs(kurtosis) < 0.5 THEN 'close to normal'
         WHEN abs(skewness) < 1.0 AND abs(kurtosis) < 1.0 THEN 'moderately similar to normal'
         ELSE 'differs from normal' END AS normality_description,
       iqr_ratio
FROM shape
