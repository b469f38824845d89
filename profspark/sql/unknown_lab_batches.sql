-- Batches whose lab code matches no known lab after trimming and upper-casing.
SELECT b.batch_id, b.lab_code, b.status
FROM batches b
WHERE NOT EXISTS (SELECT 1 FROM labs l WHERE l.lab_code = upper(trim(b.lab_code)))
