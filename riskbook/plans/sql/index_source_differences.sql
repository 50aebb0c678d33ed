WITH indexes AS (
    SELECT p.id, n.node, p.elements
    FROM products p JOIN product_nodes n ON n.product_id = p.id
    WHERE p.type = 'INDEX' AND n.node IN (SELECT underlying FROM composition)),
pieces AS (
    SELECT id, trim(unnest(string_split(elements, ','))) AS piece FROM indexes),
listed AS (
    SELECT DISTINCT p.id, n.node
    FROM pieces p JOIN product_nodes n ON n.product_id = CASE WHEN regexp_full_match(p.piece, '[+-]?[0-9]+') THEN TRY_CAST(p.piece AS BIGINT) END
    WHERE n.node IS NOT NULL),
held AS (
    SELECT DISTINCT i.id, c.share AS node FROM indexes i JOIN composition c ON c.underlying = i.node)
SELECT id AS index_id, node, 'list' AS source FROM (FROM listed EXCEPT FROM held)
UNION ALL
SELECT id, node, 'composition' FROM (FROM held EXCEPT FROM listed)
