WITH RECURSIVE
links AS (
    SELECT n.product_id, n.node
    FROM product_nodes n JOIN products p ON p.id = n.product_id
    WHERE p.type = 'INDEX' AND n.node IS NOT NULL),
paths(root, node, w) AS (
    SELECT underlying, share, weight FROM composition
    WHERE underlying IN (SELECT node FROM links)
    UNION ALL
    SELECT p.root, c.share, p.w * c.weight
    FROM paths p JOIN composition c ON c.underlying = p.node),
look AS (
    SELECT root, node AS share, sum(w) AS weight FROM paths
    WHERE NOT EXISTS (SELECT 1 FROM composition c WHERE c.underlying = paths.node)
    GROUP BY root, node),
types AS (
    SELECT share AS node, arg_min_null(sharetype, seq) AS share_type
    FROM composition GROUP BY share),
unique_deals AS (
    SELECT DISTINCT id, product_id, size, amount FROM deals),
valued AS (
    SELECT id, product_id, size,
           CASE WHEN regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
                THEN CAST(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)) END AS amount
    FROM unique_deals)
SELECT d.id AS deal_id, d.product_id, l.node, k.share, t.share_type, k.weight, d.size,
       d.amount, CAST(d.size AS DOUBLE) * k.weight AS share_size,
       CAST(d.amount AS DOUBLE) * k.weight AS exposure
FROM valued d
JOIN links l ON l.product_id = d.product_id
JOIN look k ON k.root = l.node
LEFT JOIN types t ON t.node = k.share
