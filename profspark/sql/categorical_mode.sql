-- Most frequent diagnosis value, first in code order on ties.
WITH dict AS (
    SELECT 'diagnosis' AS feature, category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code, c
    FROM (SELECT diagnosis AS category, count(*) AS c FROM specimens WHERE diagnosis IS NOT NULL GROUP BY diagnosis)
)
SELECT 'diagnosis' AS feature, first(category ORDER BY c DESC, code) AS mode,
       first(c ORDER BY c DESC, code) AS mode_count
FROM dict
