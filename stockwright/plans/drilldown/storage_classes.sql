SELECT location, left(storage_location, 1) AS storage_class, count(*) AS line_count
FROM reservations
GROUP BY ALL
