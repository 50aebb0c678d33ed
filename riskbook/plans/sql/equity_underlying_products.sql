SELECT * FROM products WHERE ul_type = 'ACTION'
