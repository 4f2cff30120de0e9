-- uses: merged_open_reservations, forecast_calendar
SELECT location, material, demand_type, bucket, count(*) AS line_count,
       sum(required_qty - withdrawn_qty)::DECIMAL(18,3) AS qty
FROM merged_open_reservations
JOIN forecast_calendar ON required_date BETWEEN first_day AND last_day
GROUP BY ALL
