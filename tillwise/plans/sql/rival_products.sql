WITH sized AS (
    SELECT *, (SELECT count(*) FROM baskets) AS n FROM products
)
SELECT a.product_id AS product_a, b.product_id AS product_b, coalesce(pairs.hits, 0) AS hits,
       a.buyers * b.buyers / a.n AS expected
FROM sized a
JOIN sized b ON a.product_id < b.product_id AND a.buyers * b.buyers >= 5 * a.n
LEFT JOIN pairs ON premise = a.product_id AND conclusion = b.product_id
WHERE 2 * coalesce(pairs.hits, 0) * a.n < a.buyers * b.buyers
