SELECT id, count(*) AS n_copies
FROM deals
GROUP BY id
HAVING count(*) > 1
