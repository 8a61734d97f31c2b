WITH held AS (
    SELECT customerid, item_id, sum(count(*)) OVER (PARTITION BY item_id) AS line_count,
           count(*) OVER (PARTITION BY item_id) AS buyers
    FROM sale_details d
    JOIN corrected_sales s ON s.id = d.sales_master_id
    JOIN contacts_master c ON c.id = s.customer_id
    JOIN stock k ON k.id = d.inventory_id
    WHERE customerid IS NOT NULL AND item_id IS NOT NULL AND sale_number IS NOT NULL
      AND category <> 'DELIVERY'
    GROUP BY customerid, item_id
),
corrected AS (
    SELECT a.item_id AS premise, b.item_id AS conclusion, count(*) / a.buyers AS new_confidence
    FROM held a JOIN held b USING (customerid)
    WHERE a.item_id <> b.item_id AND (a.line_count > 1 OR b.line_count > 1)
    GROUP BY premise, conclusion, a.buyers
    HAVING new_confidence > 0.4
)
SELECT premise, conclusion, confidence AS old_confidence, new_confidence
FROM rules FULL JOIN corrected USING (premise, conclusion)
WHERE confidence IS DISTINCT FROM new_confidence
