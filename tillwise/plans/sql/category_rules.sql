WITH held AS (
    SELECT customerid, category,
           sum(count(*)) OVER (PARTITION BY category) AS line_count,
           count(*) OVER (PARTITION BY category) AS buyers
    FROM purchases GROUP BY customerid, category
)
SELECT a.category AS premise, b.category AS conclusion, count(*) AS hits,
       count(*) / a.buyers AS confidence,
       count(*) * (SELECT count(*) FROM baskets) / (a.buyers * b.buyers) AS lift
FROM held a JOIN held b USING (customerid)
WHERE a.category <> b.category AND (a.line_count > 1 OR b.line_count > 1)
GROUP BY premise, conclusion, a.buyers, b.buyers
HAVING confidence > 0.4
