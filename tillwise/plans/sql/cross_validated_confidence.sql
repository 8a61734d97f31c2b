WITH held AS (
    SELECT fold, customerid, product_id, sum(line_count) OVER product AS product_lines,
           count(*) OVER product AS buyers
    FROM (SELECT *, unnest(range(5)) AS fold FROM holdings)
    WHERE (customerid % 5 + 5) % 5 <> fold
    WINDOW product AS (PARTITION BY fold, product_id)
),
mined AS (
    SELECT fold, a.product_id AS premise, b.product_id AS conclusion
    FROM held a JOIN held b USING (fold, customerid)
    WHERE a.product_id <> b.product_id AND (a.product_lines > 1 OR b.product_lines > 1)
    GROUP BY fold, premise, conclusion, a.buyers
    HAVING count(*) / a.buyers > 0.4
),
tested AS (
    SELECT fold, count(a.customerid) AS buyers, count(b.customerid) AS hits
    FROM mined
    LEFT JOIN holdings a ON a.product_id = premise AND (a.customerid % 5 + 5) % 5 = fold
    LEFT JOIN holdings b ON b.product_id = conclusion AND b.customerid = a.customerid
    GROUP BY fold, premise, conclusion
)
SELECT fold::INTEGER AS fold, count(hits) AS rule_count, count(*) FILTER (buyers > 0) AS tested_rules,
       coalesce(sum(hits), 0)::BIGINT AS test_hits,
       coalesce(sum(buyers - hits), 0)::BIGINT AS test_misses,
       sum(hits) / nullif(sum(buyers), 0) AS test_confidence
FROM range(5) folds(fold) LEFT JOIN tested USING (fold)
GROUP BY ALL
