SELECT reservation_id, location, material, demand_type, required_date, required_qty, withdrawn_qty
FROM reservations
WHERE required_date BETWEEN DATE '2023-01-15' AND DATE '2025-07-15'
