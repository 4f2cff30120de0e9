-- uses: open_reservations
-- Tries every planning date around a year after the key's latest line.
SELECT location, material, demand_type, max(required_date) AS required_date,
       list_min([
           max(required_date) + ahead::INT FOR ahead IN range(360, 372)
           IF max(required_date) + ahead::INT - INTERVAL 1 YEAR > max(required_date)
       ]) AS expiry_date
FROM reservations SEMI JOIN open_reservations USING (reservation_id)
WHERE material <> '' AND required_qty <> 0 AND required_date IS NOT NULL
GROUP BY location, material, demand_type
