WITH firsts AS (
    SELECT customerid, product_id AS premise, min(sold_utc) AS first_utc,
           count(*) OVER (PARTITION BY product_id) AS buyers
    FROM purchases WHERE sold_utc IS NOT NULL GROUP BY customerid, product_id
),
gaps AS (
    SELECT customerid, premise, product_id AS conclusion, buyers,
           min(epoch_us(sold_utc) - epoch_us(first_utc)) / 86400e6 AS gap_days
    FROM firsts JOIN purchases USING (customerid)
    WHERE product_id <> premise AND sold_utc > first_utc
    GROUP BY ALL
)
SELECT premise, conclusion, count(*) AS hits, count(*) / buyers AS confidence,
       avg(gap_days) AS mean_gap_days
FROM gaps
GROUP BY premise, conclusion, buyers
HAVING hits >= 2 AND confidence > 0.4
