WITH ic AS (
SELECT id, product_name, maturity, type, ul_id, ul_type,
       unnest(string_split(elements, ',')) AS index_underlying
FROM products
WHERE type = 'INDEX' AND elements IS NOT NULL
)
SELECT ic.id AS index_id, ic.index_underlying, n.id AS nested_id, n.product_name AS nested_name
FROM ic JOIN products n ON n.type = 'INDEX' AND n.id = CASE WHEN regexp_full_match(trim(ic.index_underlying), '[+-]?[0-9]+') THEN try_cast(trim(ic.index_underlying) AS BIGINT) END
