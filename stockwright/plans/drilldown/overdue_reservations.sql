SELECT reservation_id, location, material, demand_type, required_date, required_qty, withdrawn_qty
FROM reservations
WHERE required_date <= DATE '2024-01-14' AND withdrawn_qty < required_qty
