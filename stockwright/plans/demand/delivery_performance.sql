WITH customers AS (
    SELECT order_id, min(customer_id) AS customer_id FROM sales_orders GROUP BY order_id
), shipped AS (
    SELECT order_id, item_no, delivered_qty, ship_date
    FROM delivery_items
    JOIN (SELECT delivery_id, min(shipped_date) AS ship_date FROM deliveries GROUP BY ALL)
        USING (delivery_id)
), judged AS (
    SELECT order_id, schedule_date,
           (SELECT sum(s.delivered_qty) FROM shipped s
            WHERE s.order_id = c.order_id AND s.item_no = c.item_no
              AND s.ship_date <= c.schedule_date)
           >=
           (SELECT sum(l.scheduled_qty) FROM schedule_lines l
            WHERE l.order_id = c.order_id AND l.item_no = c.item_no
              AND l.scheduled_qty > 0 AND l.schedule_date <= c.schedule_date) AS is_met
    FROM (
        SELECT DISTINCT order_id, item_no, schedule_date FROM schedule_lines
        WHERE item_no IS NOT NULL AND scheduled_qty > 0 AND schedule_date < DATE '2024-01-15'
    ) c
)
SELECT customer_id, date_trunc('month', schedule_date)::DATE AS due_month,
       count(*) AS commitments, count(*) FILTER (is_met) AS met,
       count(*) FILTER (is_met) / count(*) AS met_share
FROM judged JOIN customers USING (order_id)
GROUP BY ALL
