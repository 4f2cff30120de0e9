-- uses: open_schedule_lines, sales_demand
WITH gross AS (
    SELECT location, material, demand_type, sum(scheduled_qty)::DECIMAL(18,3) AS gross_qty
    FROM (SELECT DISTINCT * EXCLUDE (bucket, scheduled_qty) FROM open_schedule_lines)
    JOIN schedule_lines USING (order_id, item_no)
    WHERE schedule_date <= DATE '2025-07-31'
    GROUP BY ALL
)
SELECT location, material, demand_type, gross_qty,
       (gross_qty - sum(scheduled_qty))::DECIMAL(18,3) AS collapsed_qty,
       sum(netted_qty)::DECIMAL(18,3) AS netted_qty,
       coalesce(-sum(qty) FILTER (qty < 0), 0)::DECIMAL(18,3) AS floored_qty,
       coalesce(sum(qty) FILTER (qty > 0), 0)::DECIMAL(18,3) AS published_qty
FROM sales_demand JOIN gross USING (location, material, demand_type)
GROUP BY location, material, demand_type, gross_qty
