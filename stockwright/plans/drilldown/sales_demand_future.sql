-- uses: overlay_demand
SELECT location, material, demand_type, bucket, sales_qty AS qty
FROM overlay_demand
WHERE bucket > 0
