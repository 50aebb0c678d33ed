SELECT DISTINCT deal_id, product_id, trade_date, maturity_date FROM (
    SELECT d.id AS deal_id, d.product_id,
           (CASE WHEN d.date BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d') AS DATE) END) AS trade_date,
           (CASE WHEN p.maturity BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(p.maturity AS VARCHAR), '%Y%m%d') AS DATE) END) AS maturity_date
    FROM deals d JOIN products p ON d.product_id = p.id)
WHERE trade_date > maturity_date
