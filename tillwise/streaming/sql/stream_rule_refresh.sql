SELECT premise, conclusion, hits, confidence FROM rules
