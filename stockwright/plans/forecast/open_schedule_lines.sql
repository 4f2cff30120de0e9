-- uses: forecast_calendar
SELECT DISTINCT location, material, demand_type, bucket, order_id, item_no, scheduled_qty
FROM schedule_lines
JOIN sales_items USING (order_id, item_no)
JOIN sales_item_status USING (order_id, item_no)
JOIN sales_orders USING (order_id)
JOIN forecast_calendar ON schedule_date BETWEEN first_day AND last_day
WHERE status IN ('A', 'B')
