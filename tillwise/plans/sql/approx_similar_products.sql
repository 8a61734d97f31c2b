SELECT premise AS product_a, conclusion AS product_b, hits / (buyers_a + buyers_b - hits) AS similarity
FROM pairs WHERE premise < conclusion AND least(buyers_a, buyers_b) >= 5 AND similarity >= 0.5
