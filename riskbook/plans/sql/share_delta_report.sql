WITH RECURSIVE paths(root, node, w) AS (
    SELECT DISTINCT underlying, underlying, CAST(1 AS DOUBLE) FROM composition
    UNION ALL
    SELECT p.root, c.share, p.w * c.weight FROM paths p JOIN composition c ON c.underlying = p.node),
leaves AS (
    SELECT root, node AS share, sum(w) AS weight FROM paths
    WHERE node NOT IN (SELECT underlying FROM composition) GROUP BY root, node),
deltas AS (
    SELECT n.node, t.currency, sum(t.amount) AS amount
    FROM trades t
    LEFT JOIN products p ON p.id = t.productid
    LEFT JOIN product_nodes n ON n.product_id = coalesce(p.ul_id, t.productid)
    WHERE t.measure = 'DELTA' AND isfinite(t.amount)
    GROUP BY n.node, t.currency)
SELECT coalesce(l.share, d.node) AS share, d.currency, sum(d.amount * coalesce(l.weight, 1)) AS delta
FROM deltas d LEFT JOIN leaves l ON l.root = d.node
GROUP BY 1, 2
