-- Statistics of the diagnosis codes over all non-NULL rows.
WITH dict AS (
    SELECT 'diagnosis' AS feature, category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code, c
    FROM (SELECT diagnosis AS category, count(*) AS c FROM specimens WHERE diagnosis IS NOT NULL GROUP BY diagnosis)
),
codes AS (SELECT CAST(d.code AS DOUBLE) AS code FROM specimens s JOIN dict d ON d.category = s.diagnosis)
SELECT 'diagnosis' AS feature, avg(code) AS mean_code, quantile_cont(code, 0.5) AS median_code,
       var_samp(code) AS variance_code, quantile_cont(code, 0.25) AS q25_code,
       quantile_cont(code, 0.5) AS q50_code, quantile_cont(code, 0.75) AS q75_code
FROM codes
