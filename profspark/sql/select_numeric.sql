-- Specimen rows restricted to their numeric columns.
SELECT id, COLUMNS('_(mean|se|worst)$'), batch_id FROM specimens
