SELECT item_id,
       first(item_id) OVER (PARTITION BY normal_form ORDER BY line_count DESC, item_id) AS preferred,
       line_count
FROM (
    SELECT item_id, count(*) AS line_count,
           translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS normal_form
    FROM sale_details WHERE item_id IS NOT NULL GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
