-- Specimen rows without the label and the loading batch.
SELECT * EXCLUDE (diagnosis, batch_id) FROM specimens
