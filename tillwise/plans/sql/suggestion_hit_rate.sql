WITH wanted AS (
    SELECT DISTINCT customerid, product_id
    FROM purchases SEMI JOIN training USING (customerid) ANTI JOIN training USING (customerid, product_id)
    WHERE sold_utc >= '2025-07-01'
),
offers AS (
    SELECT 'rules' AS method, customerid, conclusion AS product_id, max(confidence) AS score
    FROM training SEMI JOIN wanted USING (customerid) JOIN training_rules ON premise = training.product_id
    GROUP BY ALL
    UNION ALL
    SELECT 'bestsellers', customerid, product_id, -place
    FROM (
        SELECT customerid, unnest(generate_series(1, count(*) + 5)) AS place
        FROM training SEMI JOIN wanted USING (customerid) GROUP BY customerid
    )
    JOIN (
        SELECT product_id, row_number() OVER (ORDER BY max(line_count) DESC, product_id) AS place
        FROM training GROUP BY product_id
    ) USING (place)
),
suggested AS (
    SELECT method, customerid, product_id FROM offers ANTI JOIN training USING (customerid, product_id)
    QUALIFY row_number() OVER (PARTITION BY method, customerid ORDER BY score DESC, product_id) <= 5
)
SELECT method, (SELECT count(DISTINCT customerid) FROM wanted) AS customers,
       count(s.product_id) AS suggestions, count(w.product_id) AS correct,
       count(DISTINCT w.customerid) / (SELECT nullif(count(DISTINCT customerid), 0) FROM wanted) AS hit_rate
FROM (SELECT unnest(['rules', 'bestsellers']) AS method)
LEFT JOIN suggested s USING (method)
LEFT JOIN wanted w ON w.customerid = s.customerid AND w.product_id = s.product_id
GROUP BY method
