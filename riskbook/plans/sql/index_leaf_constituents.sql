WITH RECURSIVE tok AS (
    SELECT id AS src, unnest(string_split(elements, ',')) AS piece
    FROM products WHERE type = 'INDEX' AND elements IS NOT NULL),
e AS (
    SELECT DISTINCT tok.src, p.id AS dst, p.type AS dst_type
    FROM tok JOIN products p ON p.id = CASE WHEN regexp_full_match(trim(tok.piece), '[+-]?[0-9]+') THEN try_cast(trim(tok.piece) AS BIGINT) END),
reach(root, node, node_type) AS (
    SELECT src, dst, dst_type FROM e
    UNION
    SELECT reach.root, e.dst, e.dst_type FROM reach JOIN e ON e.src = reach.node)
SELECT root AS index_id, node AS leaf_id, node_type AS leaf_type
FROM reach
WHERE node_type IS DISTINCT FROM 'INDEX'
