WITH held AS (
    SELECT customerid, product_id,
           sum(count(*)) OVER (PARTITION BY product_id) AS line_count,
           count(*) OVER (PARTITION BY product_id) AS buyers
    FROM till_lines
    WHERE customerid IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL
      AND category <> 'DELIVERY'
    GROUP BY customerid, product_id
)
SELECT a.product_id AS premise, b.product_id AS conclusion, count(*) AS hits,
       count(*) / a.buyers AS confidence
FROM held a JOIN held b USING (customerid)
WHERE a.product_id <> b.product_id AND (a.line_count > 1 OR b.line_count > 1)
GROUP BY premise, conclusion, a.buyers
HAVING confidence > 0.4
