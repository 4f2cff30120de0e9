-- uses: overlay_demand
SELECT * REPLACE (greatest(qty, 0) AS qty) FROM overlay_demand
