SELECT customerid, product_id, category, order_id, count(*) AS line_count FROM purchases GROUP BY ALL
