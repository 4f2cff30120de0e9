-- uses: open_reservations, open_order_book
-- Production and sales lines with a positive open quantity.
SELECT location, material, 'production' AS source, required_date AS due_date, open_qty
FROM open_reservations WHERE open_qty > 0
UNION ALL
SELECT location, material, 'sales', schedule_date, open_qty FROM open_order_book
