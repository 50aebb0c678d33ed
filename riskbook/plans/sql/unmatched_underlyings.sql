SELECT id, type, ul_id, ul_type
FROM products p
WHERE ul_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products q WHERE q.id = p.ul_id)
