SELECT premise, conclusion, hits, confidence,
       count(b.customerid) FILTER (basket_size > 50) AS bulk_hits,
       count(b.customerid) FILTER (basket_size <= 50) / nullif(count(*) FILTER (basket_size <= 50), 0)
           AS ordinary_confidence,
       coalesce(ordinary_confidence > 0.4, false) AS survives
FROM rules
JOIN holdings a ON a.product_id = premise
JOIN baskets USING (customerid)
LEFT JOIN holdings b ON b.product_id = conclusion AND b.customerid = a.customerid
GROUP BY premise, conclusion, hits, confidence
HAVING bulk_hits > 0
