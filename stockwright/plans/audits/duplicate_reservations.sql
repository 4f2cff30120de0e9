-- uses: open_reservations
SELECT reservation_id,
       min(reservation_id) OVER (
           PARTITION BY location, material, demand_type, required_qty, withdrawn_qty, required_date,
               storage_location, production_order, planned_order, deleted_flag, final_issue_flag
       ) AS original_id,
       location, material, (required_qty - withdrawn_qty)::DECIMAL(18,3) AS open_qty
FROM reservations SEMI JOIN open_reservations USING (reservation_id)
QUALIFY reservation_id <> original_id
