WITH unique_deals AS (SELECT DISTINCT id, product_id, amount FROM deals),
valued AS (
    SELECT product_id,
           CASE WHEN regexp_full_match(trim(amount), '-?[0-9]{1,16}([.,][0-9]{1,2})?')
                THEN CAST(replace(trim(amount), ',', '.') AS DECIMAL(18, 2)) END AS value
    FROM unique_deals)
SELECT product_id, count(*) AS n_deals, sum(value) AS notional,
       count(*) FILTER (WHERE value IS NULL) AS n_unreadable
FROM valued
GROUP BY product_id
