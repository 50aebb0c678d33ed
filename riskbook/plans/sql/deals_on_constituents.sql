SELECT d.* FROM deals d
WHERE EXISTS (
    SELECT 1 FROM (SELECT unnest(string_split(elements, ',')) AS piece
                   FROM products WHERE elements IS NOT NULL) t
    WHERE CASE WHEN regexp_full_match(trim(t.piece), '[+-]?[0-9]+') THEN try_cast(trim(t.piece) AS BIGINT) END = d.product_id)
