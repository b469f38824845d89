-- The numeric summary of every measure within benign and within malignant rows.
WITH long AS (
    SELECT diagnosis, feature, value + 0.0 AS value
    FROM (UNPIVOT (SELECT diagnosis, COLUMNS('_(mean|se|worst)$') FROM specimens WHERE diagnosis IN ('B', 'M'))
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE NOT isnan(value)
),
mode AS (
    SELECT diagnosis, feature, first(value ORDER BY c DESC, value) AS mode
    FROM (SELECT diagnosis, feature, value, count(*) AS c FROM long GROUP BY ALL)
    GROUP BY diagnosis, feature
)
SELECT diagnosis, feature, count(*) AS n, any_value(mode.mode) AS mode, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, var_samp(value) AS variance, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM long JOIN mode USING (diagnosis, feature)
GROUP BY diagnosis, feature
