SELECT if_bought, min(id) AS first_id, string_agg(then_also, ', ' ORDER BY id) AS suggestions,
       count(*) AS suggestion_count
FROM (SELECT if_bought, then_also, min(id) AS id FROM live_rules GROUP BY ALL)
GROUP BY if_bought
