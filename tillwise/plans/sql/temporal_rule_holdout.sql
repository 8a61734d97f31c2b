WITH later AS (
    SELECT DISTINCT customerid, product_id FROM purchases WHERE sold_utc >= '2025-07-01'
)
SELECT premise, conclusion, confidence, count(b.customerid) AS test_hits,
       count(a.customerid) - count(b.customerid) AS test_misses,
       count(b.customerid) / nullif(count(a.customerid), 0) AS test_confidence
FROM training_rules
LEFT JOIN later a ON a.product_id = premise
LEFT JOIN later b ON b.product_id = conclusion AND b.customerid = a.customerid
GROUP BY ALL
