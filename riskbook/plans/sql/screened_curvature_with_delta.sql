SELECT * FROM (
WITH net AS (
SELECT tradeid, currency,
       CASE WHEN bool_or(isnan(amount) OR isinf(amount)) THEN sum(amount)
            ELSE CAST(round_even(sum(CASE WHEN isfinite(amount)
                                          THEN CAST(round(amount, 8) AS DECIMAL(38, 8)) END), 7) AS DOUBLE)
       END AS delta_sum
FROM trades
WHERE measure = 'DELTA'
GROUP BY tradeid, currency
)
SELECT t.tradeid, t.currency, t.measure, t.amount, t.productid, net.delta_sum
FROM trades t
JOIN net ON t.tradeid = net.tradeid AND t.currency = net.currency
WHERE t.measure = 'CURVATURE'
) t
WHERE EXISTS (SELECT 1 FROM trades v
              WHERE v.measure = 'VEGA' AND v.amount IS NOT NULL AND NOT isnan(v.amount) AND abs(v.amount) >= 1e-4
                AND v.tradeid = t.tradeid AND v.currency = t.currency)
