-- Per batch: late rows, rows without scan time and the earliest scan.
SELECT s.batch_id, max(b.received_at) AS received_at,
       CAST(sum(CASE WHEN s.scanned_at IS NOT NULL AND b.received_at IS NOT NULL
                      AND b.received_at - s.scanned_at > INTERVAL 30 DAYS THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(CASE WHEN s.scanned_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_no_scan,
       min(s.scanned_at) AS min_scanned_at
FROM specimens s LEFT JOIN batches b ON b.batch_id = s.batch_id
GROUP BY s.batch_id
