-- uses: demand_keys, merged_open_reservations, open_schedule_lines, netted_sales
WITH old_delivered AS (
    SELECT order_id, item_no, sum(delivered_qty) AS delivered_qty
    FROM delivery_items i JOIN deliveries USING (delivery_id)
    WHERE i.posted_at IS NULL OR i.posted_at < TIMESTAMPTZ '2024-01-08 00:00:00+00'
    GROUP BY ALL
), old_sales AS (
    SELECT location, material, demand_type, bucket,
           sum(scheduled_qty) - sum(DISTINCT coalesce(delivered_qty, 0)) AS qty
    FROM open_schedule_lines LEFT JOIN old_delivered USING (order_id, item_no)
    WHERE scheduled_qty IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT location, material, demand_type, 'old' AS side FROM demand_keys
    UNION
    SELECT location, material, demand_type, 'new' FROM merged_open_reservations
    WHERE material <> '' AND required_qty <> 0
      AND required_date BETWEEN DATE '2023-01-15' AND DATE '2025-07-15'
), cells AS (
    SELECT location, material, demand_type, bucket, in_old, in_new,
           greatest(o.qty, 0) AS old_qty, greatest(n.qty, 0) AS new_qty
    FROM (
        SELECT location, material, demand_type, unnest(range(19)) AS bucket,
               bool_or(side = 'old') AS in_old, bool_or(side = 'new') AS in_new
        FROM sides GROUP BY location, material, demand_type
    )
    LEFT JOIN old_sales o USING (location, material, demand_type, bucket)
    LEFT JOIN netted_sales n USING (location, material, demand_type, bucket)
)
PIVOT (
    SELECT location, material, demand_type,
           CASE WHEN NOT in_old THEN 'inserted'
                WHEN NOT in_new THEN 'deleted'
                WHEN bool_or(old_qty <> new_qty) OVER (PARTITION BY location, material, demand_type)
                    THEN 'updated'
                ELSE 'kept' END AS action,
           printf('m%02d', bucket) AS month, CASE WHEN in_new THEN new_qty END AS qty
    FROM cells
)
ON month IN ('m00', 'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09',
             'm10', 'm11', 'm12', 'm13', 'm14', 'm15', 'm16', 'm17', 'm18')
USING max(qty)
