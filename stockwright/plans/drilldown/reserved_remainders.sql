SELECT location, material, demand_type,
       coalesce(sum(required_qty) - sum(withdrawn_qty), 0)::DECIMAL(18,3) AS qty
FROM reservations
GROUP BY ALL
