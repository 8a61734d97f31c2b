WITH carts AS (
    SELECT sold_utc, list(DISTINCT product_id) AS held FROM purchases
    WHERE sold_utc IS NOT NULL GROUP BY sale_id, sold_utc
),
timed AS (
    SELECT *, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS went_live FROM published
    WHERE strftime(went_live, '%Y-%m-%d %H:%M:%S') = created_at
),
seen AS (
    SELECT id, sold_utc >= went_live AS is_after, list_has_all(held, premise) AS applies,
           list_contains(held, then_also)::INTEGER AS attached
    FROM timed LEFT JOIN carts ON true
)
SELECT id,
       count(*) FILTER (applies AND NOT is_after) AS carts_before,
       count(*) FILTER (applies AND is_after) AS carts_after,
       avg(attached) FILTER (applies AND is_after)
           - avg(attached) FILTER (applies AND NOT is_after) AS attach_change,
       avg(attached) FILTER (NOT applies AND is_after)
           - avg(attached) FILTER (NOT applies AND NOT is_after) AS control_change
FROM seen GROUP BY id
