SELECT customerid, product_id FROM holdings
WHERE customerid = (
    SELECT customerid FROM purchases GROUP BY customerid ORDER BY count(*) DESC, customerid LIMIT 1
)
