SELECT underlying, count(*) AS n_edges, sum(weight) AS weight_sum,
       count(*) FILTER (WHERE weight <= 0) AS n_nonpositive
FROM composition
GROUP BY underlying
HAVING abs(sum(weight) - 1.0) > 0.01 OR count(*) FILTER (WHERE weight <= 0) > 0
