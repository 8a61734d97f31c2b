WITH staged AS (
    SELECT 'before' AS stage, if_bought, then_also, min(id) AS id FROM live_rules
    GROUP BY if_bought, then_also
    UNION ALL
    SELECT 'after', premise, conclusion, row_number() OVER (ORDER BY confidence DESC, premise, conclusion)
    FROM rules
)
SELECT stage, if_bought, min(id) AS first_id, string_agg(then_also, ', ' ORDER BY id) AS suggestions,
       count(*) AS suggestion_count
FROM staged GROUP BY stage, if_bought
