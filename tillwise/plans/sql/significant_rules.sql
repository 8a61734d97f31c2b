WITH cells AS (
    SELECT premise, conclusion, hits, confidence,
           unnest([hits, buyers_a - hits, buyers_b - hits, n - buyers_a - buyers_b + hits]) AS observed,
           unnest([buyers_a * buyers_b, buyers_a * (n - buyers_b),
                   (n - buyers_a) * buyers_b, (n - buyers_a) * (n - buyers_b)]) / n AS expected
    FROM (SELECT *, (SELECT count(*) FROM baskets) AS n FROM rules)
    WHERE hits * n > buyers_a * buyers_b
)
SELECT premise, conclusion, hits, confidence, 2 * sum(observed * ln(observed / expected)) AS g_score
FROM cells WHERE observed > 0
GROUP BY ALL
HAVING g_score > 10.83
