-- Measure cells below zero.
SELECT id, batch_id, feature, value
FROM (UNPIVOT (SELECT id, batch_id, COLUMNS('_(mean|se|worst)$') FROM specimens)
      ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value)
WHERE value < 0
