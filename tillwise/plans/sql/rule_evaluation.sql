SELECT premise, conclusion, confidence,
       count(b.customerid) AS eval_hits,
       count(a.customerid) - count(b.customerid) AS eval_misses,
       coalesce(count(b.customerid) / nullif(count(a.customerid), 0), -1) AS eval_confidence
FROM rules
LEFT JOIN (FROM holdings WHERE customerid NOT BETWEEN 0 AND 199) a ON a.product_id = premise
LEFT JOIN holdings b ON b.product_id = conclusion AND b.customerid = a.customerid
GROUP BY ALL
