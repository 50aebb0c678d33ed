SELECT share AS node, count(*) AS n_edges
FROM composition c
WHERE NOT EXISTS (SELECT 1 FROM composition p WHERE p.underlying = c.share)
GROUP BY share
HAVING bool_or(sharetype = 'INDEX')
