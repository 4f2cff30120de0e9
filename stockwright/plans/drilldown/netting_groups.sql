-- uses: open_schedule_lines, delivered_quantity, netted_sales
SELECT location, material, demand_type, bucket, count(DISTINCT (order_id, item_no)) AS item_count,
       count(DISTINCT coalesce(delivered_qty, 0)) AS delivered_values, qty
FROM open_schedule_lines l
JOIN netted_sales USING (location, material, demand_type, bucket)
LEFT JOIN delivered_quantity USING (order_id, item_no)
WHERE l.scheduled_qty IS NOT NULL
GROUP BY ALL
