SELECT DISTINCT underlying FROM composition
