WITH held AS (
    SELECT run_no, customerid, product_id, sum(count(*)) OVER product AS line_count,
           count(*) OVER product AS buyers
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM purchases)
    WHERE run_no >= CASE WHEN booked_utc >= '2025-12-28' THEN 3
                         WHEN booked_utc >= '2025-12-21' THEN 2 ELSE 1 END
    GROUP BY run_no, customerid, product_id
    WINDOW product AS (PARTITION BY run_no, product_id)
)
SELECT run_no, a.product_id AS premise, b.product_id AS conclusion, count(*) AS hits,
       count(*) / a.buyers AS confidence
FROM held a JOIN held b USING (run_no, customerid)
WHERE a.product_id <> b.product_id AND (a.line_count > 1 OR b.line_count > 1)
GROUP BY run_no, premise, conclusion, a.buyers
HAVING confidence > 0.4
