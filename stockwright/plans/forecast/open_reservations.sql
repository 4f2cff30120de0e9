-- uses: forecast_calendar
SELECT reservation_id, location, material, demand_type, required_date,
       (required_qty - withdrawn_qty)::DECIMAL(18,3) AS open_qty, bucket
FROM reservations
LEFT JOIN forecast_calendar ON required_date BETWEEN first_day AND last_day
WHERE required_qty <> withdrawn_qty
  AND storage_location NOT LIKE 'Q%'
  AND (production_order <> '' OR planned_order <> '')
  AND deleted_flag <> 'X'
  AND final_issue_flag <> 'X'
