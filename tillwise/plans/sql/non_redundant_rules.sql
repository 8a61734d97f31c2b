WITH supports AS (
    SELECT itemset AS premise, support AS buyers FROM frequent_sets
    UNION ALL
    SELECT [], count(*) FROM baskets
),
scored AS (
    SELECT premise, conclusion, hits, hits / buyers AS confidence
    FROM (
        SELECT [item FOR item IN itemset IF item <> conclusion] AS premise, conclusion, support AS hits
        FROM (SELECT *, unnest(itemset) AS conclusion FROM frequent_sets WHERE len(itemset) <= 4)
    )
    JOIN supports USING (premise)
)
SELECT whole.premise, conclusion, whole.hits, whole.confidence,
       max(simpler.confidence) AS simpler_confidence
FROM scored whole JOIN scored simpler USING (conclusion)
WHERE whole.confidence > 0.4
  AND len(simpler.premise) < len(whole.premise) AND list_has_all(whole.premise, simpler.premise)
GROUP BY whole.premise, conclusion, whole.hits, whole.confidence
HAVING whole.confidence > simpler_confidence
