SELECT seq, underlying, share,
       NOT EXISTS (SELECT 1 FROM composition p WHERE p.underlying = c.share) AS is_leaf
FROM composition c
