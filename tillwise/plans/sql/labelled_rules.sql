WITH labels AS (
    SELECT product_id, concat_ws(':', product_id, min(product_desc)) AS label
    FROM purchases GROUP BY product_id
)
SELECT premise, conclusion, a.label AS premise_label, b.label AS conclusion_label, confidence
FROM rules JOIN labels a ON a.product_id = premise JOIN labels b ON b.product_id = conclusion
