SELECT * FROM sales_item_status WHERE status = 'A' OR status = 'B'
