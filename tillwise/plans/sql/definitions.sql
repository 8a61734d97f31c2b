-- The relations that the other statements build on.
WITH RECURSIVE
stock AS (
    SELECT i.id, i.description_1 AS product_desc, l.lookup_value AS category
    FROM inventory_master i
    LEFT JOIN lookup_master l ON l.id = i.category_code_id AND l.lookup_key = 'category_code'
),
lines AS (
    SELECT s.sale_number AS order_id, c.customerid, d.quantity AS qty_ordered,
           d.item_id AS product_id, k.category, k.product_desc, s.id AS sale_id, d.created_at,
           k.id AS stock_id,
           make_timestamp(epoch_us(s.sale_date)) AS sold_utc,
           make_timestamp(epoch_us(d.created_at)) AS booked_utc
    FROM sale_details d
    JOIN sales_master s ON s.id = d.sales_master_id
    JOIN contacts_master c ON c.id = s.customer_id
    JOIN stock k ON k.id = d.inventory_id
),
purchases AS (
    SELECT * FROM lines
    WHERE customerid IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL
      AND category <> 'DELIVERY'
),
holdings AS (
    SELECT customerid, product_id, count(*) AS line_count FROM purchases GROUP BY ALL
),
baskets AS (
    SELECT customerid, count(*) AS basket_size FROM holdings GROUP BY ALL
),
products AS (
    SELECT product_id, sum(line_count)::BIGINT AS line_count, count(*) AS buyers
    FROM holdings GROUP BY ALL
),
shared AS (
    SELECT customerid, a.product_id AS premise, b.product_id AS conclusion
    FROM holdings a JOIN holdings b USING (customerid)
    WHERE a.product_id <> b.product_id
),
pairs AS (
    SELECT premise, conclusion, hits, hits / a.buyers AS confidence,
           a.buyers AS buyers_a, b.buyers AS buyers_b,
           a.line_count AS lines_a, b.line_count AS lines_b
    FROM (SELECT premise, conclusion, count(*) AS hits FROM shared GROUP BY ALL)
    JOIN products a ON a.product_id = premise
    JOIN products b ON b.product_id = conclusion
),
candidates AS (
    SELECT * FROM pairs WHERE lines_a > 1 OR lines_b > 1
),
rules AS (
    SELECT * FROM candidates WHERE confidence > 0.4
),
training AS (
    SELECT customerid, product_id,
           sum(count(*)) OVER (PARTITION BY product_id) AS line_count,
           count(*) OVER (PARTITION BY product_id) AS buyers
    FROM purchases WHERE sold_utc < '2025-07-01' GROUP BY customerid, product_id
),
training_rules AS (
    SELECT a.product_id AS premise, b.product_id AS conclusion, count(*) / a.buyers AS confidence
    FROM training a JOIN training b USING (customerid)
    WHERE a.product_id <> b.product_id AND (a.line_count > 1 OR b.line_count > 1)
    GROUP BY premise, conclusion, a.buyers
    HAVING confidence > 0.4
),
published AS (
    SELECT *, list_sort(list_distinct(string_split(if_bought, ', '))) AS premise FROM live_rules
),
premise_products AS (
    SELECT id, then_also, len(premise) AS premise_size, unnest(premise) AS product_id FROM published
),
corrected_sales AS (
    SELECT * FROM sales_master WHERE id NOT IN (SELECT sales_master_id FROM sale_changes)
    UNION ALL
    SELECT sales_master_id, sale_number, customer_id, sale_date
    FROM sale_changes
    QUALIFY row_number() OVER (PARTITION BY sales_master_id ORDER BY change_id DESC) = 1
        AND change_type <> 'delete'
),
till_records AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}')
              AND regexp_full_match(coalesce(fields[3], '0'), '-?[0-9]+(\.[0-9]+)?') AS is_valid
    FROM (
        SELECT *, [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] AS fields
        FROM till_exports WHERE line_no <> 1
    )
),
till_lines AS (
    SELECT fields[1] AS order_id, fields[2] AS customerid, try_cast(fields[3] AS DOUBLE) AS qty_ordered,
           fields[4] AS product_id, fields[5] AS category, fields[6] AS product_desc
    FROM till_records WHERE is_valid
),
-- Each basket's subsets that at least 25 baskets hold.
frequent_subsets AS (
    SELECT customerid, [product_id] AS itemset FROM holdings
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 25
    UNION ALL
    SELECT customerid, list_append(itemset, product_id)
    FROM frequent_subsets JOIN holdings USING (customerid)
    WHERE product_id > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY itemset, product_id) >= 25
),
frequent_sets AS (
    SELECT itemset, count(*) AS support FROM frequent_subsets GROUP BY ALL
),
-- Each basket's subsets that the level-by-level search keeps at a minimum support of 50.
kept_subsets AS (
    SELECT customerid, [product_id] AS itemset, 0::BIGINT AS ext_count
    FROM holdings JOIN products USING (product_id) WHERE products.line_count > 50
    UNION ALL
    SELECT DISTINCT customerid, grown, count(*) OVER (PARTITION BY grown) AS extensions
    FROM (
        SELECT customerid, list_sort(list_append(itemset, product_id)) AS grown
        FROM kept_subsets JOIN holdings USING (customerid)
        WHERE len(itemset) < 5 AND NOT list_contains(itemset, product_id)
    )
    QUALIFY extensions >= 50
),
kept_sets AS (
    SELECT itemset, len(itemset)::INTEGER AS k, ext_count, count(*) AS support
    FROM kept_subsets WHERE len(itemset) > 1 GROUP BY ALL
)
