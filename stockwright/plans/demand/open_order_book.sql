-- uses: delivered_with_header
WITH items AS (
    SELECT * FROM (SELECT DISTINCT * FROM sales_items)
    SEMI JOIN sales_orders USING (order_id)
    SEMI JOIN (FROM sales_item_status WHERE status IN ('A', 'B')) USING (order_id, item_no)
    QUALIFY count(*) OVER (PARTITION BY order_id, item_no) = 1
), dates AS (
    SELECT order_id, item_no, schedule_date, sum(scheduled_qty)::DECIMAL(18,3) AS scheduled_qty
    FROM schedule_lines WHERE scheduled_qty > 0 AND schedule_date IS NOT NULL
    GROUP BY ALL
), queued AS (
    SELECT *, (SELECT coalesce(sum(e.scheduled_qty), 0) FROM dates e
               WHERE e.order_id = d.order_id AND e.item_no = d.item_no
                 AND e.schedule_date < d.schedule_date) AS earlier_qty
    FROM dates d
)
SELECT order_id, item_no, schedule_date, location, material, demand_type, scheduled_qty,
       (scheduled_qty - greatest(coalesce(delivered, 0) - earlier_qty, 0))::DECIMAL(18,3)
           AS open_qty
FROM queued
JOIN items USING (order_id, item_no)
LEFT JOIN delivered_with_header USING (order_id, item_no)
WHERE open_qty > 0
