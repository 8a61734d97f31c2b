SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY line_count DESC, product_id))::INTEGER
           AS position,
       product_id, line_count
FROM (
    SELECT sold_utc::DATE - dayofweek(sold_utc)::INTEGER AS week_start, product_id, count(*) AS line_count
    FROM purchases WHERE sold_utc IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 5
