SELECT * FROM (
    SELECT id, date, amount,
           (CASE WHEN date BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END) IS NULL AS bad_date,
           NOT coalesce(regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?'), false) AS bad_amount
    FROM deals)
WHERE bad_date OR bad_amount
