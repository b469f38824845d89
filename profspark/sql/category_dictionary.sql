-- Code of every distinct diagnosis value, in code-point order from zero.
WITH dict AS (
    SELECT 'diagnosis' AS feature, category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code, c
    FROM (SELECT diagnosis AS category, count(*) AS c FROM specimens WHERE diagnosis IS NOT NULL GROUP BY diagnosis)
)
SELECT feature, category, code FROM dict
