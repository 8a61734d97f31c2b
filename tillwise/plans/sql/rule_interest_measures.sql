SELECT premise, conclusion, confidence, hits / n AS support,
       hits * n / (buyers_a * buyers_b) AS lift,
       (hits * n - buyers_a * buyers_b) / (n * n) AS leverage,
       (1 - buyers_b / n) / nullif(1 - confidence, 0) AS conviction
FROM (SELECT *, (SELECT count(*) FROM baskets) AS n FROM rules)
