SELECT t.*
FROM trades t
WHERE t.measure = 'CURVATURE'
  AND EXISTS (SELECT 1 FROM trades v
              WHERE v.measure = 'VEGA' AND v.amount IS NOT NULL AND NOT isnan(v.amount) AND abs(v.amount) >= 1e-4
                AND v.tradeid IS NOT DISTINCT FROM t.tradeid
                AND v.currency IS NOT DISTINCT FROM t.currency)
