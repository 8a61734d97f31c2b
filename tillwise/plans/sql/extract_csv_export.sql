SELECT order_id, customerid, qty_ordered, product_id, category, product_desc FROM lines
