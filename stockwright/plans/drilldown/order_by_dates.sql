-- uses: open_reservations
SELECT reservation_id, required_date, required_date - greatest(lead_time_days, 0) AS order_by_date
FROM open_reservations LEFT JOIN material_sites USING (location, material)
WHERE open_qty > 0
