-- uses: open_reservations
SELECT DISTINCT location, material, demand_type
FROM reservations SEMI JOIN open_reservations USING (reservation_id)
WHERE material <> ''
  AND required_qty <> 0
  AND required_date BETWEEN DATE '2023-01-15' AND DATE '2025-07-15'
