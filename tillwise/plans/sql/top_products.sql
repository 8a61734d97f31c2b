SELECT (row_number() OVER (ORDER BY line_count DESC, product_id))::INTEGER AS position,
       product_id, line_count
FROM products
QUALIFY position <= 5
