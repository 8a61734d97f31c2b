WITH seeds AS (
    SELECT product_id
    FROM (SELECT * FROM products ORDER BY line_count DESC, product_id LIMIT 5)
    WHERE line_count > 1
)
SELECT premise, conclusion FROM pairs
WHERE confidence > 0.4 AND (premise IN (FROM seeds) OR conclusion IN (FROM seeds))
