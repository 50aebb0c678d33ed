SELECT p.id, p.ul_id, p.ul_type, u.type AS actual_type
FROM products p JOIN products u ON p.ul_id = u.id
WHERE p.ul_type IS DISTINCT FROM u.type
