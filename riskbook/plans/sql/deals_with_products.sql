SELECT d.id AS deal_id, d.valeur, d.date, d.size, d.amount, d.product_id, p.product_name, p.maturity, p.type, p.ul_id, p.ul_type, p.elements
FROM deals d JOIN products p ON d.product_id = p.id
