-- Ids with several rows: versions, batches and label disagreement.
WITH d AS (SELECT *, count(*) AS copies FROM specimens GROUP BY ALL)
SELECT id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT batch_id) AS n_batches,
       coalesce(min(diagnosis) <> max(diagnosis), false) AS labels_differ
FROM d GROUP BY id HAVING sum(copies) >= 2
