WITH rows AS (
    SELECT DISTINCT d.id AS deal_id, d.amount, p.ul_id, u.product_name AS ul_name
    FROM deals d
    JOIN products p ON d.product_id = p.id
    LEFT JOIN products u ON p.ul_id = u.id
    WHERE p.ul_type = 'ACTION'),
valued AS (
    SELECT ul_id, ul_name,
           CASE WHEN regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
                THEN CAST(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)) END AS value
    FROM rows)
SELECT ul_id, ul_name, count(*) AS n_deals, sum(value) AS notional,
       count(*) FILTER (WHERE value IS NULL) AS n_unreadable
FROM valued
GROUP BY ul_id, ul_name
