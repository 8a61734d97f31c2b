SELECT premise, conclusion, hits, buyers_a - hits AS misses, confidence, confidence > 0.4 AS kept
FROM candidates
