SELECT * FROM (
    SELECT *,
           CASE WHEN tradeid IS NULL THEN 'null_tradeid'
                WHEN measure IS NULL OR measure NOT IN ('DELTA', 'CURVATURE', 'VEGA') THEN 'bad_measure'
                WHEN amount IS NULL OR isnan(amount) OR isinf(amount) THEN 'bad_amount'
           END AS reason
    FROM trades)
WHERE reason IS NOT NULL
