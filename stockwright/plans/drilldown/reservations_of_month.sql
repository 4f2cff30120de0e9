SELECT reservation_id, location, material, demand_type, required_date, required_qty, withdrawn_qty
FROM reservations
WHERE strftime(required_date, '%Y-%m') = '2024-02'
