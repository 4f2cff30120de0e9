-- uses: line_of_balance_filled, open_reservations, open_order_book
WITH supply AS (
    SELECT location, material, balance_date,
           sum(greatest(0, in_transit + forecasted
               + CASE WHEN balance_date = DATE '2024-01-15' THEN start_balance ELSE 0 END))
               OVER (PARTITION BY location, material ORDER BY balance_date) AS supplied
    FROM line_of_balance_filled
), queue AS (
    SELECT *, sum(open_qty) OVER (
        PARTITION BY location, material
        ORDER BY schedule_date, reservation_id NULLS FIRST, order_id, item_no) AS asked
    FROM (
        SELECT * FROM open_order_book
        UNION ALL BY NAME
        SELECT *, required_date AS schedule_date FROM open_reservations
        WHERE open_qty > 0 AND required_date IS NOT NULL
    )
)
SELECT order_id, item_no, schedule_date, location, material, open_qty,
       min(greatest(balance_date, schedule_date)) FILTER (supplied >= asked) AS promised_date,
       (promised_date - schedule_date)::INT AS days_late,
       CASE WHEN count(supplied) = 0 THEN 'untracked' WHEN promised_date IS NULL THEN 'short'
            WHEN days_late > 0 THEN 'late' ELSE 'on_time' END AS status
FROM queue LEFT JOIN supply USING (location, material)
WHERE reservation_id IS NULL
GROUP BY order_id, item_no, schedule_date, location, material, open_qty
