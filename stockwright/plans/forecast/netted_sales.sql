-- uses: open_schedule_lines, delivered_quantity
-- Sales demand of every key, whether or not the forecast covers it.
SELECT location, material, demand_type, bucket,
       sum(l.scheduled_qty)::DECIMAL(18,3) AS scheduled_qty,
       sum(DISTINCT coalesce(delivered_qty, 0))::DECIMAL(18,3) AS netted_qty,
       (sum(l.scheduled_qty) - netted_qty)::DECIMAL(18,3) AS qty
FROM open_schedule_lines l LEFT JOIN delivered_quantity USING (order_id, item_no)
WHERE l.scheduled_qty IS NOT NULL
GROUP BY location, material, demand_type, bucket
