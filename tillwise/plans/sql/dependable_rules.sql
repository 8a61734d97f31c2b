SELECT premise, conclusion, hits, confidence,
       (confidence + z * z / (2 * n) - z * sqrt((confidence * (1 - confidence) + z * z / (4 * n)) / n))
           / (1 + z * z / n) AS confidence_floor
FROM (SELECT *, buyers_a AS n, 1.96::DOUBLE AS z FROM rules)
WHERE confidence_floor > 0.4
