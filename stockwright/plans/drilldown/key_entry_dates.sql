-- uses: open_reservations
-- Tries every planning date around 18 months before the key's earliest line.
SELECT location, material, demand_type, min(required_date) AS required_date,
       list_min([
           min(required_date) - back::INT FOR back IN range(540, 555)
           IF min(required_date) - back::INT + INTERVAL 18 MONTH >= min(required_date)
       ]) AS entry_date
FROM reservations SEMI JOIN open_reservations USING (reservation_id)
WHERE material <> '' AND required_qty <> 0 AND required_date IS NOT NULL
GROUP BY location, material, demand_type
