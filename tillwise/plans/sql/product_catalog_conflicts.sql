SELECT product_id, count(DISTINCT product_desc) AS descriptions,
       list_sort(list_distinct(list(category))) AS categories, count(*) AS line_count
FROM lines WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING descriptions > 1 OR len(categories) > 1
