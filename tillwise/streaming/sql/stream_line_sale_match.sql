SELECT coalesce(id, sales_master_id) AS sale_id, id IS NOT NULL AS sale_found,
       count(sales_master_id) AS line_count,
       count(*) FILTER (epoch_us(created_at) - epoch_us(sale_date) > 86400000000) AS late_lines
FROM sales_master
FULL JOIN (FROM sale_details WHERE sales_master_id IS NOT NULL) ON id = sales_master_id
GROUP BY ALL
