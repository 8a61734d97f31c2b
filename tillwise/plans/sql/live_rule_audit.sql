SELECT id, 'duplicate' AS problem FROM published
QUALIFY id > min(id) OVER (PARTITION BY premise, then_also)
UNION ALL
SELECT id, 'self_rule' FROM published WHERE list_contains(premise, then_also)
UNION ALL
SELECT DISTINCT id, 'unknown_product'
FROM (SELECT id, unnest(list_append(premise, then_also)) AS item_id FROM published)
ANTI JOIN sale_details USING (item_id)
UNION ALL
SELECT id, 'missing_time' FROM published WHERE created_at IS NULL OR updated_at IS NULL
