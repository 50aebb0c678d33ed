SELECT * FROM products WHERE type = 'INDEX'
