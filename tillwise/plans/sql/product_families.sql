WITH RECURSIVE links AS (
    SELECT premise, conclusion FROM rules INTERSECT SELECT conclusion, premise FROM rules
),
reached AS (
    SELECT premise AS origin, premise AS product_id FROM links
    UNION
    SELECT origin, conclusion FROM reached JOIN links ON premise = product_id WHERE conclusion > origin
)
SELECT product_id, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY product_id
