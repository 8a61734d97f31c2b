SELECT product_id, line_count, buyers, line_count > 1 AS is_seed FROM products
