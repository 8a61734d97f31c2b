WITH grid AS (
    SELECT min_support, unnest([20, 40, 60, 80]) AS min_confidence_pct
    FROM (SELECT unnest([1, 2, 5, 10, 50]) AS min_support)
)
SELECT min_support, min_confidence_pct, count(premise) AS rule_count,
       count(DISTINCT premise) AS premises, count(DISTINCT conclusion) AS conclusions
FROM grid
LEFT JOIN pairs
  ON hits * ((lines_a > min_support)::INTEGER + (lines_b > min_support)::INTEGER) >= min_support
 AND hits * 100 > buyers_a * min_confidence_pct
GROUP BY ALL
