WITH RECURSIVE paths(root, node, w, len) AS (
    SELECT underlying, share, weight, 1 FROM composition 
    UNION ALL
    SELECT p.root, c.share, p.w * c.weight, p.len + 1
    FROM paths p JOIN composition c ON c.underlying = p.node),
leaf_paths AS (
    SELECT root, node, w, len FROM paths
    WHERE NOT EXISTS (SELECT 1 FROM composition c WHERE c.underlying = paths.node)),
lt AS (SELECT root, node, sum(w) AS weight FROM leaf_paths GROUP BY root, node)
SELECT root AS underlying, count(*) AS n_shares, map_from_entries(list({'k': node, 'v': weight})) AS weights
FROM lt
GROUP BY root
