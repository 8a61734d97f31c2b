SELECT (row_number() OVER (ORDER BY customerid, product_id, category, order_id))::INTEGER AS position, *
FROM (
    SELECT customerid, product_id, category, order_id, count(*) AS line_count
    FROM purchases GROUP BY ALL
)
QUALIFY position <= 5
