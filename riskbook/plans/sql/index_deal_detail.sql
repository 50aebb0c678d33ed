WITH ic AS (
SELECT id, product_name, maturity, type, ul_id, ul_type,
       unnest(string_split(elements, ',')) AS index_underlying
FROM products
WHERE type = 'INDEX' AND elements IS NOT NULL
)
SELECT d.id AS deal_id, d.valeur, d.date, d.size, d.amount, d.product_id, ic.product_name, ic.index_underlying,
       c.id AS constituent_id, c.product_name AS constituent_product_name,
       c.maturity AS constituent_maturity, c.type AS constituent_type, c.ul_id AS constituent_ul_id,
       c.ul_type AS constituent_ul_type, c.elements AS constituent_elements
FROM deals d
JOIN ic ON d.product_id = ic.id
LEFT JOIN products c ON c.id = CASE WHEN regexp_full_match(trim(ic.index_underlying), '[+-]?[0-9]+') THEN try_cast(trim(ic.index_underlying) AS BIGINT) END
