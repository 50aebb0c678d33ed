SELECT share AS node,
       list_sort(list(DISTINCT sharetype) FILTER (WHERE sharetype IS NOT NULL)) AS share_types,
       CAST(count(DISTINCT sharetype) AS INTEGER) AS n_types
FROM composition
GROUP BY share
HAVING count(DISTINCT sharetype) >= 2
