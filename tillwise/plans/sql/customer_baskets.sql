SELECT customerid, list(product_id ORDER BY product_id) AS products, count(*) AS basket_size
FROM holdings GROUP BY ALL
