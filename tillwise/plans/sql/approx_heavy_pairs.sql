SELECT premise AS product_a, conclusion AS product_b, hits AS support
FROM pairs WHERE premise < conclusion AND hits * 200 >= (SELECT count(*) FROM baskets)
