SELECT underlying, share, count(*) AS n_edges, sum(weight) AS total_weight, min(seq) AS first_seq
FROM composition
GROUP BY underlying, share
HAVING count(*) >= 2
