SELECT id, valeur, CASE WHEN date BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
       size,
       CASE WHEN regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
            THEN CAST(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)) END AS amount,
       product_id
FROM deals
