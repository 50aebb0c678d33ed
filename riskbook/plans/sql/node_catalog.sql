WITH typed AS (SELECT share AS node, arg_min_null(sharetype, seq) AS share_type FROM composition GROUP BY share),
nodes AS (SELECT underlying AS node FROM composition UNION SELECT share FROM composition)
SELECT nodes.node, typed.share_type
FROM nodes LEFT JOIN typed ON typed.node = nodes.node
