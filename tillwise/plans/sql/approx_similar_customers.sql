WITH held AS (
    SELECT * FROM holdings JOIN baskets USING (customerid) WHERE basket_size >= 10
)
SELECT a.customerid AS customer_a, b.customerid AS customer_b,
       count(*) / (a.basket_size + b.basket_size - count(*)) AS similarity
FROM held a JOIN held b USING (product_id)
WHERE a.customerid < b.customerid
GROUP BY customer_a, customer_b, a.basket_size, b.basket_size
HAVING similarity >= 0.5
