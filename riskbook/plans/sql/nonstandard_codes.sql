SELECT 'currency' AS field, currency AS code, upper(trim(currency)) AS standard_code, count(*) AS n_rows
FROM trades WHERE currency <> upper(trim(currency)) GROUP BY currency
UNION ALL
SELECT 'measure' AS field, measure AS code, upper(trim(measure)) AS standard_code, count(*) AS n_rows
FROM trades WHERE measure <> upper(trim(measure)) GROUP BY measure
