-- One row per present measure cell.
SELECT u.id, u.batch_id, u.feature, fd.position, u.value + 0.0 AS value
FROM (UNPIVOT (SELECT id, batch_id, COLUMNS('_(mean|se|worst)$') FROM specimens)
      ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value) u
JOIN feature_dictionary fd ON fd.feature_name = u.feature
WHERE NOT isnan(u.value)
