SELECT if_bought, then_also,
       CASE WHEN copies IS NULL THEN 'added' WHEN confidence IS NULL THEN 'dropped' ELSE 'kept' END
           AS status,
       coalesce(copies, 0) AS live_rows, confidence
FROM (SELECT premise AS if_bought, conclusion AS then_also, confidence FROM rules)
FULL JOIN (SELECT if_bought, then_also, count(*) AS copies FROM live_rules GROUP BY ALL)
    USING (if_bought, then_also)
