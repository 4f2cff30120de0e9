-- uses: forecast_calendar
SELECT order_id, item_no, bucket, scheduled_qty, count(*) AS line_count
FROM schedule_lines
JOIN forecast_calendar ON schedule_date BETWEEN first_day AND last_day
SEMI JOIN (FROM sales_item_status WHERE status IN ('A', 'B')) USING (order_id, item_no)
SEMI JOIN sales_orders USING (order_id)
GROUP BY ALL
