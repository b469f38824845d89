-- Per UTC scan day and measure: count and mean of rows at most 30 days late (unknown batches kept).
WITH kept AS (
    SELECT s.* FROM specimens s LEFT JOIN batches b ON b.batch_id = s.batch_id
    WHERE s.scanned_at IS NOT NULL
      AND NOT coalesce(b.received_at - s.scanned_at > INTERVAL 30 DAYS, false)
),
long AS (
    SELECT CAST(timezone('UTC', scanned_at) AS DATE) AS day, feature, value
    FROM (UNPIVOT (SELECT scanned_at, COLUMNS('_(mean|se|worst)$') FROM kept)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
    WHERE NOT isnan(value)
)
SELECT day, feature, count(*) AS n, avg(value) AS mean FROM long GROUP BY day, feature
