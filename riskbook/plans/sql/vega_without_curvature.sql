SELECT v.tradeid, v.currency, count(*) AS n_vega
FROM trades v
WHERE v.measure = 'VEGA' AND v.amount IS NOT NULL AND NOT isnan(v.amount) AND abs(v.amount) >= 1e-4
  AND NOT EXISTS (SELECT 1 FROM trades c
                  WHERE c.measure = 'CURVATURE'
                    AND c.tradeid IS NOT DISTINCT FROM v.tradeid
                    AND c.currency IS NOT DISTINCT FROM v.currency)
GROUP BY v.tradeid, v.currency
