WITH readable AS (
    SELECT DISTINCT id, product_id, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
           CAST(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)) AS amount
    FROM deals
    WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')
      AND regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?')),
days AS (
    SELECT product_id, date, count(*) AS n_deals, sum(amount) AS day_amount
    FROM readable WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, sum(day_amount) OVER (PARTITION BY product_id ORDER BY date) AS position FROM days
