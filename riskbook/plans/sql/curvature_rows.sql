SELECT * FROM trades WHERE measure = 'CURVATURE'
