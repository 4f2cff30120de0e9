-- uses: open_reservations
WITH history AS (
    SELECT material, list_sort(list(required_qty)) AS quantities, (count(*) + 1) // 2 AS middle
    FROM reservations
    WHERE material <> '' AND required_qty > 0 AND required_date < DATE '2024-01-15'
    GROUP BY material
    HAVING count(*) >= 20
), usual AS (
    SELECT material, quantities[middle] AS typical_qty,
           list_sort([abs(q - quantities[middle]) FOR q IN quantities])[middle] AS spread_qty
    FROM history
)
SELECT reservation_id, material, required_qty, typical_qty, spread_qty::DECIMAL(18,3) AS spread_qty,
       (required_qty - typical_qty)::DOUBLE / spread_qty::DOUBLE AS score
FROM reservations
JOIN usual USING (material)
SEMI JOIN open_reservations USING (reservation_id)
WHERE spread_qty > 0 AND required_qty - typical_qty > 20 * spread_qty
