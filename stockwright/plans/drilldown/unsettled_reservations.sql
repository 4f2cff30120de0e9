SELECT reservation_id, location, material, demand_type, required_date, required_qty, withdrawn_qty
FROM reservations
WHERE material <> '' AND required_qty NOT IN (0, withdrawn_qty)
