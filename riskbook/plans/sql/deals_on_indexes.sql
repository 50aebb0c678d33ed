SELECT d.*, p.product_name, p.type
FROM deals d JOIN products p ON d.product_id = p.id
WHERE p.type = 'INDEX'
