SELECT customerid, list_sort(list(DISTINCT product_id)) AS products, count(*) AS line_count,
       max(created_at) AS last_booked
FROM purchases GROUP BY ALL
