-- uses: open_reservations
SELECT reservation_id, DATE '2024-01-15' AS planning_date,
       (required_date - planning_date)::INT AS days_left
FROM open_reservations
WHERE open_qty > 0
