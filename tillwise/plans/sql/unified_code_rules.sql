WITH spellings AS (
    SELECT item_id AS product_id,
           first(item_id) OVER (
               PARTITION BY translate(
                   trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
               )
               ORDER BY count(*) DESC, item_id
           ) AS code
    FROM sale_details GROUP BY item_id
),
held AS (
    SELECT customerid, code, sum(count(*)) OVER (PARTITION BY code) AS line_count,
           count(*) OVER (PARTITION BY code) AS buyers
    FROM purchases JOIN spellings USING (product_id) GROUP BY customerid, code
)
SELECT a.code AS premise, b.code AS conclusion, count(*) AS hits, count(*) / a.buyers AS confidence
FROM held a JOIN held b USING (customerid)
WHERE a.code <> b.code AND (a.line_count > 1 OR b.line_count > 1)
GROUP BY premise, conclusion, a.buyers
HAVING confidence > 0.4
