SELECT * FROM deals d
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = d.product_id)
