SELECT id, sale_number, customer_id, sale_date FROM corrected_sales
