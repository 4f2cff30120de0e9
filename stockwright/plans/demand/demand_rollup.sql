-- uses: sales_demand, forecast_calendar
SELECT date_trunc('quarter', month_start)::DATE AS quarter_start, level,
       CASE WHEN level LIKE 'location%' THEN location END AS location,
       CASE WHEN level LIKE '%type' THEN demand_type END AS demand_type,
       sum(qty)::DECIMAL(18,3) AS qty,
       sum(qty::DECIMAL(26,3) * coalesce(unit_cost, 0))::DECIMAL(38,5) AS value,
       count(DISTINCT material) AS material_count
FROM (
    SELECT *, unnest(['location_type', 'location', 'type', 'all']) AS level
    FROM sales_demand
    JOIN forecast_calendar USING (bucket)
    LEFT JOIN material_sites USING (location, material)
    WHERE qty > 0
)
GROUP BY 1, 2, 3, 4
