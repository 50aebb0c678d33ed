SELECT p.id AS product_id, p.product_name, n.node
FROM products p
LEFT JOIN (SELECT product_id, node FROM product_nodes
           WHERE node IN (SELECT underlying FROM composition)) n ON n.product_id = p.id
WHERE p.type = 'INDEX'
