SELECT d.id AS deal_id, d.valeur, d.date, d.size, d.amount, d.product_id, p.product_name, p.type, p.ul_id, p.ul_type,
       u.id AS udl_id, u.product_name AS ul_name, u.type AS udl_type
FROM deals d
JOIN products p ON d.product_id = p.id
LEFT JOIN products u ON p.ul_id = u.id
WHERE p.ul_type = 'ACTION'
