SELECT id AS udl_id, product_name AS ul_name, type AS ul_type FROM products
