WITH oldest AS (
    SELECT * FROM live_rules QUALIFY id = min(id) OVER (PARTITION BY if_bought, then_also)
)
SELECT coalesce(
           id,
           (SELECT coalesce(max(id), 0) FROM live_rules)
           + row_number() OVER (PARTITION BY id ORDER BY confidence DESC, premise, conclusion)
       ) AS id,
       premise AS if_bought, conclusion AS then_also,
       if(oldest.id IS NULL, '2026-01-04 00:00:00', created_at) AS created_at,
       '2026-01-04 00:00:00' AS updated_at
FROM rules LEFT JOIN oldest ON if_bought = premise AND then_also = conclusion
