WITH held AS (
    SELECT quarter_start, customerid, product_id, sum(count(*)) OVER product AS line_count,
           count(*) OVER product AS buyers
    FROM (SELECT *, date_trunc('quarter', sold_utc)::DATE AS quarter_start FROM purchases)
    GROUP BY quarter_start, customerid, product_id
    WINDOW product AS (PARTITION BY quarter_start, product_id)
),
mined AS (
    SELECT quarter_start, a.product_id AS premise, b.product_id AS conclusion, count(*) AS hits,
           count(*) / a.buyers AS confidence
    FROM held a JOIN held b USING (quarter_start, customerid)
    WHERE a.product_id <> b.product_id AND (a.line_count > 1 OR b.line_count > 1)
    GROUP BY quarter_start, premise, conclusion, a.buyers
    HAVING confidence > 0.4
)
SELECT mined.*, earlier.confidence AS previous_confidence
FROM mined
LEFT JOIN mined earlier
  ON earlier.premise = mined.premise AND earlier.conclusion = mined.conclusion
 AND earlier.quarter_start + INTERVAL 3 MONTH = mined.quarter_start
