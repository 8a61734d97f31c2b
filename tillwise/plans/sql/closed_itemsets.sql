WITH supersets AS (
    SELECT [item FOR item IN itemset IF item <> added] AS itemset, max(support) AS best_support
    FROM (SELECT *, unnest(itemset) AS added FROM frequent_sets)
    GROUP BY 1
)
SELECT itemset, support, best_support IS NULL AS is_maximal
FROM frequent_sets LEFT JOIN supersets USING (itemset)
WHERE len(itemset) > 1 AND best_support IS DISTINCT FROM support
