SELECT * EXCLUDE (line), (delivered_qty * headers)::DECIMAL(18,3) AS counted_qty
FROM (
    SELECT i.*, count(*) AS headers
    FROM (SELECT *, row_number() OVER () AS line FROM delivery_items) i
    JOIN deliveries USING (delivery_id)
    GROUP BY ALL
)
