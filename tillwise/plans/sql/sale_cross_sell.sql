WITH carts AS (
    SELECT DISTINCT sale_id, product_id FROM purchases
),
held AS (
    SELECT sale_id, id, then_also AS product_id FROM premise_products JOIN carts USING (product_id)
    GROUP BY sale_id, id, then_also, premise_size HAVING count(*) = premise_size
),
fired AS (
    SELECT sale_id, product_id, min(id) AS rule_id
    FROM held ANTI JOIN carts USING (sale_id, product_id) GROUP BY ALL
)
SELECT sale_id, (row_number() OVER (PARTITION BY sale_id ORDER BY rule_id))::INTEGER AS position,
       product_id, rule_id
FROM fired
QUALIFY position <= 3
