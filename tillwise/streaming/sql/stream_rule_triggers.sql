WITH owned AS (
    SELECT customerid, product_id, min(created_at) AS owned_at
    FROM purchases WHERE created_at IS NOT NULL GROUP BY ALL
),
triggered AS (
    SELECT customerid, id AS rule_id, then_also AS product_id, max(owned_at) AS triggered_at
    FROM premise_products JOIN owned USING (product_id)
    GROUP BY customerid, id, then_also, premise_size HAVING count(*) = premise_size
)
SELECT customerid, rule_id, triggered_at, owned_at IS NOT NULL AS converted
FROM triggered LEFT JOIN owned USING (customerid, product_id)
WHERE owned_at IS NULL OR owned_at > triggered_at
