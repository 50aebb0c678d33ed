WITH ic AS (
SELECT id, product_name, maturity, type, ul_id, ul_type,
       unnest(string_split(elements, ',')) AS index_underlying
FROM products
WHERE type = 'INDEX' AND elements IS NOT NULL
)
SELECT d.id AS deal_id, d.valeur, d.date, d.size, d.amount, d.product_id, ic.product_name, ic.index_underlying
FROM deals d JOIN ic ON d.product_id = ic.id
