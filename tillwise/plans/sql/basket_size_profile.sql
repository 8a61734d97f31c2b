SELECT *, sum(pairs) OVER (ORDER BY basket_size DESC) / nullif(sum(pairs) OVER (), 0) AS pair_share_from
FROM (
    SELECT basket_size, count(*) AS baskets, count(*) * basket_size * (basket_size - 1) // 2 AS pairs
    FROM baskets GROUP BY basket_size
)
