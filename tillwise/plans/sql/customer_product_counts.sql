SELECT customerid, product_id, count(*) AS line_count
FROM lines
WHERE customerid IS NOT NULL AND product_id IS NOT NULL AND category IS DISTINCT FROM 'DELIVERY'
GROUP BY ALL
