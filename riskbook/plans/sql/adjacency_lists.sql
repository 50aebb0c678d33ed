SELECT underlying, count(*) AS n_children,
       list(share ORDER BY seq) AS children, list(weight ORDER BY seq) AS weights
FROM composition
GROUP BY underlying
