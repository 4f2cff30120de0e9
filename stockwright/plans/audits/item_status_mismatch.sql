-- uses: delivered_with_header
WITH scheduled AS (
    SELECT order_id, item_no, sum(scheduled_qty)::DECIMAL(18,3) AS scheduled_qty
    FROM schedule_lines GROUP BY ALL
)
SELECT DISTINCT order_id, item_no, status,
       CASE WHEN coalesce(delivered, 0) <= 0 THEN 'A'
            WHEN delivered < scheduled_qty THEN 'B'
            ELSE 'C' END AS expected_status,
       scheduled_qty, coalesce(delivered, 0)::DECIMAL(18,3) AS delivered_qty
FROM sales_item_status
JOIN scheduled USING (order_id, item_no)
LEFT JOIN delivered_with_header USING (order_id, item_no)
WHERE scheduled_qty > 0 AND status IS DISTINCT FROM expected_status
