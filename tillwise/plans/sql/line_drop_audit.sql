SELECT CASE WHEN s.id IS NULL THEN 'no_sale'
            WHEN c.id IS NULL THEN 'no_contact'
            WHEN k.id IS NULL THEN 'no_inventory'
            WHEN category IS NULL THEN 'no_category'
            WHEN category = 'DELIVERY' THEN 'delivery'
            WHEN customerid IS NULL THEN 'null_customer'
            WHEN item_id IS NULL THEN 'null_product'
            WHEN sale_number IS NULL THEN 'null_order'
            ELSE 'mined' END AS outcome,
       count(*) AS line_count
FROM sale_details d
LEFT JOIN sales_master s ON s.id = d.sales_master_id
LEFT JOIN contacts_master c ON c.id = s.customer_id
LEFT JOIN stock k ON k.id = d.inventory_id
GROUP BY ALL
