WITH holders AS (
    SELECT id AS rule_id, customerid, then_also AS product_id
    FROM premise_products JOIN holdings USING (product_id)
    GROUP BY id, customerid, then_also, premise_size HAVING count(*) = premise_size
)
SELECT rule_id, customerid, product_id FROM holders ANTI JOIN holdings USING (customerid, product_id)
