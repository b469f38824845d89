-- Every specimen row with the code of its diagnosis.
WITH dict AS (
    SELECT 'diagnosis' AS feature, category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code, c
    FROM (SELECT diagnosis AS category, count(*) AS c FROM specimens WHERE diagnosis IS NOT NULL GROUP BY diagnosis)
)
SELECT s.id, s.batch_id, s.diagnosis, d.code
FROM specimens s LEFT JOIN dict d ON d.category = s.diagnosis
