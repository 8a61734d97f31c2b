SELECT customerid, product_id, category, order_id, count(*) AS line_count
FROM till_lines
WHERE COLUMNS(*) IS NOT NULL AND category <> 'DELIVERY'
GROUP BY ALL
