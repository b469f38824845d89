-- Width of the IQR relative to the central 90 % range, in words.
WITH long AS (
    SELECT u.feature, fd.position, u.value + 0.0 AS value
    FROM (UNPIVOT (SELECT COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS(*) INTO NAME feature VALUE value) u
    JOIN feature_dictionary fd ON fd.feature_name = u.feature
    WHERE NOT isnan(u.value)
),
quant AS (
    SELECT feature, count(*) AS n,
           quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           quantile_cont(value, 0.95) AS p95
    FROM long GROUP BY feature
),
ratio AS (SELECT feature, (q75 - q25) / nullif(p95 - p05, 0) AS iqr_ratio FROM quant)
SELECT feature, iqr_ratio, CASE WHEN iqr_ratio > 0.5 THEN 'large (more than 50% of interquartile range)'
         WHEN iqr_ratio > 0.3 THEN 'medium (30-50% of interquartile range)'
         ELSE 'small (less than 30% of interquartile range)' END AS iqr_description FROM ratio
