-- Specimen rows restricted to their non-numeric columns.
SELECT diagnosis, scanned_at FROM specimens
