SELECT order_id, item_no, location, material, demand_type, count(*) AS line_count,
       coalesce(sum(scheduled_qty), 0)::DECIMAL(18,3) AS scheduled_qty,
       min(schedule_date) AS first_date, max(schedule_date) AS last_date
FROM (SELECT DISTINCT * FROM sales_items)
JOIN schedule_lines USING (order_id, item_no)
SEMI JOIN (FROM sales_item_status WHERE status IN ('A', 'B')) USING (order_id, item_no)
SEMI JOIN sales_orders USING (order_id)
GROUP BY ALL
