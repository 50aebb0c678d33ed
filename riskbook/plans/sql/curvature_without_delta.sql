SELECT t.*
FROM trades t
WHERE t.measure = 'CURVATURE'
  AND NOT EXISTS (SELECT 1 FROM trades d
                  WHERE d.measure = 'DELTA' AND d.tradeid = t.tradeid AND d.currency = t.currency)
