WITH weighed AS (
    SELECT customerid, product_id, count(*) AS line_count,
           0.5 ** least(20, (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(sold_utc)))
                            // (90 * 86400000000)) AS weight
    FROM purchases WHERE sold_utc < '2026-01-01' GROUP BY ALL
),
held AS (
    SELECT *, sum(weight) OVER product AS product_weight, sum(line_count) OVER product AS product_lines
    FROM weighed WINDOW product AS (PARTITION BY product_id)
)
SELECT a.product_id AS premise, b.product_id AS conclusion, a.product_weight AS premise_weight,
       sum(a.weight) / a.product_weight AS confidence
FROM held a JOIN held b USING (customerid)
WHERE a.product_id <> b.product_id AND (a.product_lines > 1 OR b.product_lines > 1)
GROUP BY premise, conclusion, a.product_weight
HAVING confidence > 0.4
