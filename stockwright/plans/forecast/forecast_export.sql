-- uses: overlay_demand, forecast_calendar
SELECT location, material, demand_type,
       CASE WHEN bucket = 0 THEN 'Current_Month' ELSE 'Current_Month+' || bucket END AS month_label,
       month_start, greatest(qty, 0) AS qty
FROM overlay_demand JOIN forecast_calendar USING (bucket)
