SELECT row_number() OVER (ORDER BY confidence DESC, rules.premise, conclusion) AS id,
       [premise] AS premise, conclusion, hits, buyers_a - hits AS misses, confidence
FROM rules
