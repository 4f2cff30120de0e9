-- uses: open_reservations, demand_keys
SELECT o.location, o.material, o.demand_type, bucket,
       sum(r.required_qty)::DECIMAL(18,3) AS required_qty,
       sum(r.withdrawn_qty)::DECIMAL(18,3) AS withdrawn_qty,
       sum(open_qty)::DECIMAL(18,3) AS qty
FROM open_reservations o
JOIN demand_keys USING (location, material, demand_type)
JOIN reservations r USING (reservation_id)
WHERE bucket IS NOT NULL
GROUP BY ALL
