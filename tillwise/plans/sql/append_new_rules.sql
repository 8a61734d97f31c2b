SELECT if_bought, then_also, count(*) AS row_count
FROM (
    SELECT if_bought, then_also FROM live_rules
    UNION ALL
    (SELECT premise, conclusion FROM rules EXCEPT SELECT if_bought, then_also FROM live_rules)
)
GROUP BY ALL
