WITH dated AS (
    SELECT DISTINCT id AS deal_id,
           CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date
    FROM deals WHERE date BETWEEN 10000101 AND 99991231),
days AS (
    SELECT deal_id, trade_date, date_diff('day', DATE '1970-01-01', trade_date) AS day
    FROM dated WHERE trade_date IS NOT NULL),
blocks AS (
    SELECT deal_id, trade_date, day, median(day) OVER (PARTITION BY deal_id // 1000) AS m
    FROM days)
SELECT deal_id, trade_date,
       CAST(DATE '1970-01-01' + CAST(floor(m) AS INTEGER) AS DATE) AS block_median,
       m - day AS days_early
FROM blocks WHERE m - day > 30
