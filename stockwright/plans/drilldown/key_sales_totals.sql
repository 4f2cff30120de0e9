-- uses: overlay_demand
SELECT location, material, demand_type, sum(sales_qty)::DECIMAL(18,3) AS qty
FROM overlay_demand
GROUP BY ALL
