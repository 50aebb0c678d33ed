SELECT id, product_name, maturity, type, ul_id, ul_type,
       unnest(string_split(elements, ',')) AS index_underlying
FROM products
WHERE type = 'INDEX' AND elements IS NOT NULL
