-- uses: production_demand
SELECT location, material, demand_type,
       CASE WHEN bucket = 0 THEN 'Current_Month' ELSE 'Current_Month+' || bucket END AS month_label,
       qty
FROM production_demand
