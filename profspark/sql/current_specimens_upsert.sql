-- One current row per specimen id: latest batch arrival, then batch id, then scan time; ties set aside.
WITH d AS (
    SELECT DISTINCT s.*, b.received_at
    FROM specimens s LEFT JOIN batches b ON b.batch_id = s.batch_id
),
r AS (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, batch_id DESC,
                                                      scanned_at DESC NULLS LAST) AS rk
    FROM d
),
top AS (SELECT * EXCLUDE (rk) FROM r WHERE rk = 1),
single AS (SELECT id FROM top GROUP BY id HAVING count(*) = 1)
SELECT top.* FROM top JOIN single USING (id)
