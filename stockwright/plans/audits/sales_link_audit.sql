WITH verdicts AS (
    SELECT 'item_without_header' AS check_name,
           NOT EXISTS (FROM sales_orders p WHERE p.order_id = t.order_id) AS bad
    FROM sales_items t
    UNION ALL
    SELECT 'item_without_status', NOT EXISTS (
        FROM sales_item_status p WHERE p.order_id = t.order_id AND p.item_no = t.item_no)
    FROM sales_items t
    UNION ALL
    SELECT 'item_without_schedule', NOT EXISTS (
        FROM schedule_lines p WHERE p.order_id = t.order_id AND p.item_no = t.item_no)
    FROM sales_items t
    UNION ALL
    SELECT 'schedule_without_item', NOT EXISTS (
        FROM sales_items p WHERE p.order_id = t.order_id AND p.item_no = t.item_no)
    FROM schedule_lines t
    UNION ALL
    SELECT 'delivery_without_item', NOT EXISTS (
        FROM sales_items p WHERE p.order_id = t.order_id AND p.item_no = t.item_no)
    FROM delivery_items t
    UNION ALL
    SELECT 'delivery_without_header',
           NOT EXISTS (FROM deliveries p WHERE p.delivery_id = t.delivery_id)
    FROM delivery_items t
    UNION ALL
    SELECT 'repeated_order', count(order_id) OVER (PARTITION BY order_id) > 1 FROM sales_orders
    UNION ALL
    SELECT 'repeated_item', count(order_id || item_no) OVER (PARTITION BY order_id, item_no) > 1
    FROM sales_items
    UNION ALL
    SELECT 'repeated_status', count(order_id || item_no) OVER (PARTITION BY order_id, item_no) > 1
    FROM sales_item_status
    UNION ALL
    SELECT 'repeated_delivery', count(delivery_id) OVER (PARTITION BY delivery_id) > 1
    FROM deliveries
)
SELECT check_name, count(bad) AS checked_rows, count(*) FILTER (bad) AS bad_rows
FROM unnest([
    'item_without_header', 'item_without_status', 'item_without_schedule', 'schedule_without_item',
    'delivery_without_item', 'delivery_without_header',
    'repeated_order', 'repeated_item', 'repeated_status', 'repeated_delivery'
]) AS checks(check_name)
LEFT JOIN verdicts USING (check_name)
GROUP BY check_name
