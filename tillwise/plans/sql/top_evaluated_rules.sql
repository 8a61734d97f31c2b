WITH evaluated AS (
    SELECT premise, conclusion, count(b.customerid) / nullif(count(a.customerid), 0) AS eval_confidence
    FROM rules
    LEFT JOIN (FROM holdings WHERE customerid NOT BETWEEN 0 AND 199) a ON a.product_id = premise
    LEFT JOIN holdings b ON b.product_id = conclusion AND b.customerid = a.customerid
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY eval_confidence DESC NULLS LAST, premise, conclusion))::INTEGER
           AS position, *
FROM evaluated
QUALIFY position <= 5
