-- Specimen rows with exact repeats removed.
SELECT DISTINCT * FROM specimens
