SELECT * FROM (SELECT order_id, customerid, qty_ordered, product_id, category, product_desc FROM lines)
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(qty_ordered) AND category <> 'DELIVERY'
