WITH formed AS (
    SELECT [item FOR item IN itemset IF item <> conclusion] AS premise, conclusion, support AS hits
    FROM (SELECT *, unnest(itemset) AS conclusion FROM kept_sets)
),
holders AS (
    SELECT premise, customerid
    FROM (SELECT DISTINCT premise, unnest(premise) AS product_id FROM formed)
    JOIN holdings USING (product_id)
    GROUP BY premise, customerid HAVING count(*) = len(premise)
)
SELECT premise, conclusion, hits, buyers - hits AS misses, hits / buyers AS confidence
FROM formed JOIN (SELECT premise, count(*) AS buyers FROM holders GROUP BY ALL) USING (premise)
WHERE hits / buyers > 0.4
