WITH reasons AS (
    SELECT h.customerid, conclusion AS product_id, max(confidence) AS score,
           first(premise ORDER BY confidence DESC, premise) AS because_of
    FROM holdings h
    JOIN rules ON premise = h.product_id
    ANTI JOIN holdings owned ON owned.customerid = h.customerid AND owned.product_id = conclusion
    GROUP BY ALL
)
SELECT customerid,
       (row_number() OVER (PARTITION BY customerid ORDER BY score DESC, product_id))::INTEGER AS position,
       product_id, score, because_of
FROM reasons
QUALIFY position <= 5
