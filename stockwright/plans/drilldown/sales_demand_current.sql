-- uses: overlay_demand
SELECT location, material, demand_type, sales_qty AS qty FROM overlay_demand WHERE bucket = 0
