SELECT DISTINCT location, material, demand_type FROM reservations
