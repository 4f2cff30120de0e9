SELECT reservation_id AS line_id, location, material, 'production' AS source,
       required_date AS due_date, (required_qty - withdrawn_qty)::DECIMAL(18,3) AS open_qty
FROM reservations
