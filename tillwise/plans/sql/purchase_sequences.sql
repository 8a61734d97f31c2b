WITH RECURSIVE visits AS (
    SELECT DISTINCT customerid, product_id, sold_utc FROM purchases WHERE sold_utc IS NOT NULL
),
completed AS (
    SELECT customerid, [product_id] AS bought, min(sold_utc) AS ended_utc
    FROM visits GROUP BY customerid, product_id
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 25
    UNION ALL
    SELECT customerid, list_append(bought, product_id), min(sold_utc)
    FROM completed JOIN visits USING (customerid)
    WHERE sold_utc > ended_utc AND len(bought) < 4
    GROUP BY customerid, bought, product_id
    QUALIFY count(*) OVER (PARTITION BY bought, product_id) >= 25
)
SELECT bought AS products, count(*) AS support FROM completed WHERE len(bought) > 1 GROUP BY ALL
