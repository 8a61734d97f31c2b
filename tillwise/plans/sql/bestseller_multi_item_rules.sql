WITH RECURSIVE seeds AS (
    FROM (FROM products ORDER BY line_count DESC, product_id LIMIT 5) WHERE line_count > 50
),
grown_subsets AS (
    SELECT customerid, [product_id] AS itemset FROM holdings SEMI JOIN seeds USING (product_id)
    UNION ALL
    SELECT DISTINCT customerid, grown
    FROM (
        SELECT customerid, list_sort(list_append(itemset, product_id)) AS grown
        FROM grown_subsets JOIN holdings USING (customerid)
        WHERE len(itemset) < 5 AND NOT list_contains(itemset, product_id)
    )
    QUALIFY count(*) OVER (PARTITION BY grown) >= 50
),
formed AS (
    SELECT [item FOR item IN itemset IF item <> conclusion] AS premise, conclusion, count(*) AS hits
    FROM (SELECT *, unnest(itemset) AS conclusion FROM grown_subsets WHERE len(itemset) > 1)
    GROUP BY itemset, conclusion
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
