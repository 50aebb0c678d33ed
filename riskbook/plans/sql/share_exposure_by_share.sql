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
per_product AS (
    SELECT product_id,
           sum(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
                    THEN CAST(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)) END) AS notional,
           sum(size) AS total_size
    FROM (SELECT DISTINCT id, product_id, size, amount FROM deals)
    GROUP BY product_id)
SELECT k.share, count(DISTINCT d.product_id) AS n_products,
       sum(CAST(d.notional AS DOUBLE) * k.weight) AS notional_exposure,
       sum(CAST(d.total_size AS DOUBLE) * k.weight) AS size_exposure
FROM per_product d
JOIN links l ON l.product_id = d.product_id
JOIN look k ON k.root = l.node
GROUP BY k.share
