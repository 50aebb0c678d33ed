WITH deltas AS (
    SELECT coalesce(p.ul_id, t.productid) AS underlying_id, t.currency, t.amount
    FROM trades t
    LEFT JOIN products p ON p.id = t.productid
    WHERE t.measure = 'DELTA')
SELECT underlying_id, currency, count(*) AS n_rows,
       CASE WHEN bool_or(isnan(amount) OR isinf(amount)) THEN sum(amount)
            ELSE CAST(round_even(sum(CASE WHEN isfinite(amount)
                                          THEN CAST(round(amount, 8) AS DECIMAL(38, 8)) END), 7) AS DOUBLE)
       END AS delta_sum
FROM deltas
GROUP BY underlying_id, currency
