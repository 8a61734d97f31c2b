WITH holders AS (
    SELECT id, customerid FROM premise_products JOIN holdings USING (product_id)
    GROUP BY id, customerid, premise_size HAVING count(*) = premise_size
)
SELECT id, count(b.customerid) AS hits, count(a.customerid) - count(b.customerid) AS misses,
       hits / nullif(hits + misses, 0) AS confidence, coalesce(confidence > 0.4, false) AS still_holds
FROM live_rules
LEFT JOIN holders a USING (id)
LEFT JOIN holdings b ON b.customerid = a.customerid AND b.product_id = then_also
GROUP BY id
