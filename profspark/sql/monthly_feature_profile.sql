-- Per UTC month of scanning and measure: count, mean and exact median.
WITH long AS (
    SELECT CAST(date_trunc('month', timezone('UTC', scanned_at)) AS DATE) AS month, feature, value
    FROM (UNPIVOT (SELECT scanned_at, COLUMNS('_(mean|se|worst)$') FROM specimens WHERE scanned_at IS NOT NULL)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE NOT isnan(value)
)
SELECT month, feature, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median
FROM long GROUP BY month, feature
