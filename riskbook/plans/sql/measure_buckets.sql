SELECT tradeid, currency, measure, count(*) AS n_rows
FROM trades
GROUP BY tradeid, currency, measure
