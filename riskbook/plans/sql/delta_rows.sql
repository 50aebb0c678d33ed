SELECT * FROM trades WHERE measure = 'DELTA'
