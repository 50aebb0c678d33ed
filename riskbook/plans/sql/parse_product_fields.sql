SELECT id, product_name, CASE WHEN maturity BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(maturity AS VARCHAR), '%Y%m%d') AS DATE) END AS maturity,
       type, ul_id, ul_type, elements
FROM products
