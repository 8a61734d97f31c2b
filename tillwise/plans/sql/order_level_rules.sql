WITH held AS (
    SELECT sale_id, product_id,
           sum(count(*)) OVER (PARTITION BY product_id) AS line_count,
           count(*) OVER (PARTITION BY product_id) AS carts
    FROM purchases GROUP BY sale_id, product_id
)
SELECT a.product_id AS premise, b.product_id AS conclusion, count(*) AS hits,
       count(*) / a.carts AS confidence
FROM held a JOIN held b USING (sale_id)
WHERE a.product_id <> b.product_id AND (a.line_count > 1 OR b.line_count > 1)
GROUP BY premise, conclusion, a.carts
HAVING confidence > 0.4
