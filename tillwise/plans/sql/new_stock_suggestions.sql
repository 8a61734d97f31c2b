WITH described AS (
    SELECT id, list_distinct([lower(word) FOR word IN regexp_extract_all(description_1, '[A-Za-z0-9]+')]) AS words
    FROM inventory_master
),
worded AS (
    SELECT id, len(words) AS size, unnest(words) AS word FROM described
),
usual AS (
    SELECT stock_id AS id, product_id AS premise FROM purchases GROUP BY stock_id, product_id
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY count(*) DESC, product_id) = 1
),
compared AS (
    SELECT unsold.id AS inventory_id, premise, count(*) / (unsold.size + sold.size - count(*)) AS similarity
    FROM (FROM worded ANTI JOIN sale_details ON id = inventory_id) unsold
    JOIN (FROM worded JOIN usual USING (id) SEMI JOIN rules USING (premise)) sold USING (word)
    GROUP BY unsold.id, unsold.size, sold.id, sold.size, premise
),
matched AS (
    FROM compared WHERE similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY similarity DESC, premise) = 1
)
SELECT inventory_id,
       (row_number() OVER (PARTITION BY inventory_id ORDER BY confidence DESC, conclusion))::INTEGER AS position,
       premise AS like_product, conclusion AS product_id, similarity
FROM matched JOIN rules USING (premise)
QUALIFY position <= 5
