SELECT value FROM (
    SELECT CASE WHEN regexp_full_match(trim(piece), '[+-]?[0-9]+') THEN try_cast(trim(piece) AS BIGINT) END AS value
    FROM (SELECT unnest(string_split(elements, ',')) AS piece FROM products WHERE elements IS NOT NULL))
WHERE value IS NOT NULL
