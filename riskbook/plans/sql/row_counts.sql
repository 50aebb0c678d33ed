SELECT 'delta_sum' AS dataset, count(*) AS n_rows
FROM (SELECT DISTINCT tradeid, currency FROM trades WHERE measure = 'DELTA')
UNION ALL
SELECT 'curvature_with_delta', count(*)
FROM trades t
WHERE t.measure = 'CURVATURE'
  AND EXISTS (SELECT 1 FROM trades d
              WHERE d.measure = 'DELTA' AND d.tradeid = t.tradeid AND d.currency = t.currency)
