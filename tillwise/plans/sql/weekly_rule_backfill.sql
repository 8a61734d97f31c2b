WITH held AS (
    SELECT sunday, customerid, product_id, sum(count(*)) OVER product AS line_count,
           count(*) OVER product AS buyers
    FROM (SELECT *, DATE '2025-10-05' + 7 * unnest(range(13))::INTEGER AS sunday FROM purchases)
    WHERE booked_utc IS NULL OR booked_utc < sunday
    GROUP BY sunday, customerid, product_id
    WINDOW product AS (PARTITION BY sunday, product_id)
),
mined AS (
    SELECT sunday, a.product_id AS premise, b.product_id AS conclusion
    FROM held a JOIN held b USING (sunday, customerid)
    WHERE a.product_id <> b.product_id AND (a.line_count > 1 OR b.line_count > 1)
    GROUP BY sunday, premise, conclusion, a.buyers
    HAVING count(*) / a.buyers > 0.4
),
spans AS (
    SELECT *, sunday - 7 * (row_number() OVER (PARTITION BY premise, conclusion ORDER BY sunday))::INTEGER
                  AS span
    FROM mined
)
SELECT premise, conclusion, min(sunday) AS first_sunday, max(sunday) AS last_sunday
FROM spans GROUP BY premise, conclusion, span
