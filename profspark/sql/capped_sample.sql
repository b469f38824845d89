-- At most 5000 values per measure, ordered by md5('42:id:batch_id') then value.
WITH long AS (
    SELECT u.feature, u.id, u.batch_id, u.value + 0.0 AS value,
           md5('42:' || CAST(u.id AS VARCHAR) || ':' || CAST(u.batch_id AS VARCHAR)) AS h
    FROM (UNPIVOT (SELECT id, batch_id, COLUMNS('_(mean|se|worst)$') FROM specimens)
          ON COLUMNS('_(mean|se|worst)$') INTO NAME feature VALUE value) u
    WHERE NOT isnan(u.value)
)
SELECT feature, id, batch_id, value
FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY h, value) AS rn FROM long)
WHERE rn <= 5000
