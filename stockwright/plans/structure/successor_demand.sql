-- uses: open_reservations
WITH RECURSIVE steps AS (
    SELECT location, material, successor_material FROM material_sites WHERE successor_material <> ''
), walk AS (
    SELECT location, material, successor_material AS reached, [material] AS visited FROM steps
    UNION ALL
    SELECT w.location, w.material, s.successor_material, list_append(visited, reached)
    FROM walk w JOIN steps s ON s.location = w.location AND s.material = w.reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT w.location, w.material, reached AS final_material, len(visited)::INT AS hops
    FROM walk w ANTI JOIN steps s ON s.location = w.location AND s.material = w.reached
)
SELECT location, material, final_material, hops,
       coalesce(sum(open_qty) FILTER (open_qty > 0), 0)::DECIMAL(18,3) AS open_qty
FROM steps
LEFT JOIN ends USING (location, material)
LEFT JOIN open_reservations USING (location, material)
GROUP BY ALL
