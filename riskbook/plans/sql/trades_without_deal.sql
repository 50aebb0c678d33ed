SELECT tradeid, count(*) AS n_rows, count(DISTINCT currency) AS n_currencies
FROM trades t
WHERE tradeid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM deals d WHERE d.id = t.tradeid)
GROUP BY tradeid
