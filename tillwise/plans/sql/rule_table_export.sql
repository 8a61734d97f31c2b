SELECT id, if_bought, then_also, created_at, updated_at FROM live_rules
