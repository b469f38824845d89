-- Numeric summary of the measures over current specimen versions only.
WITH d AS (
    SELECT DISTINCT s.*, b.received_at
    FROM specimens s LEFT JOIN batches b ON b.batch_id = s.batch_id
),
r AS (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, batch_id DESC,
                                                      scanned_at DESC NULLS LAST) AS rk
    FROM d
),
top AS (SELECT * EXCLUDE (rk) FROM r WHERE rk = 1),
single AS (SELECT id FROM top GROUP BY id HAVING count(*) = 1),
cur AS (SELECT top.* FROM top JOIN single USING (id)),
long AS (
    SELECT feature, value + 0.0 AS value
    FROM (UNPIVOT (SELECT COLUMNS('_(mean|se|worst)$') FROM cur)
          ON COLUMNS(*) INTO NAME feature VALUE value)
    WHERE NOT isnan(value)
),
mode AS (
    SELECT feature, first(value ORDER BY c DESC, value) AS mode
    FROM (SELECT feature, value, count(*) AS c FROM long GROUP BY feature, value)
    GROUP BY feature
)
SELECT feature, count(*) AS n, any_value(mode.mode) AS mode, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, var_samp(value) AS variance, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM long JOIN mode USING (feature)
GROUP BY feature
