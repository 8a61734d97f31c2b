SELECT premise AS product_a, conclusion AS product_b,
       hits * ((lines_a > 1)::INTEGER + (lines_b > 1)::INTEGER) AS ext_count, hits AS support
FROM candidates WHERE premise < conclusion
