SELECT premise, conclusion, hits, buyers_a - hits AS misses, confidence FROM rules
