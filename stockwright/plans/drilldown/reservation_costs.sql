-- uses: open_reservations
SELECT reservation_id, location, material, open_qty, unit_cost,
       (open_qty::DECIMAL(26,3) * unit_cost)::DECIMAL(38,5) AS value
FROM open_reservations LEFT JOIN material_sites USING (location, material)
WHERE open_qty > 0
