SELECT category, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (is_premise) AS premise_products,
       count(DISTINCT product_id) FILTER (is_suggested) AS suggested_products,
       count(*) FILTER (is_suggested) / count(*) AS suggested_share
FROM (
    SELECT *, product_id IN (SELECT premise FROM rules) AS is_premise,
           product_id IN (SELECT conclusion FROM rules) AS is_suggested
    FROM purchases
)
GROUP BY ALL
