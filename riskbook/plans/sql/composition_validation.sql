WITH RECURSIVE e AS (
    SELECT DISTINCT underlying AS u, share AS s FROM composition
    WHERE underlying IS NOT NULL AND share IS NOT NULL AND weight IS NOT NULL),
reach(a, b) AS (
    SELECT u, s FROM e
    UNION
    SELECT reach.a, e.s FROM reach JOIN e ON e.u = reach.b)
SELECT seq, underlying, share, weight,
       CASE WHEN underlying IS NULL OR share IS NULL OR weight IS NULL THEN 'null_field'
            ELSE 'cycle' END AS problem
FROM composition c
WHERE underlying IS NULL OR share IS NULL OR weight IS NULL
   OR EXISTS (SELECT 1 FROM reach WHERE reach.a = c.share AND reach.b = c.underlying)
