SELECT rule_no::INTEGER AS rule_no,
       format('Rule #{}: If a person buys {}, they will also buy {}', rule_no, premise, conclusion)
           AS rule_text,
       printf('- Confidence: %.2f%%', confidence * 100) AS confidence_text
FROM (SELECT *, row_number() OVER (ORDER BY confidence DESC, premise, conclusion) AS rule_no FROM rules)
WHERE rule_no <= 5
