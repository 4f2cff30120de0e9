-- uses: line_of_balance_filled, open_reservations
WITH supply AS (
    SELECT *, sum(amount) OVER (PARTITION BY location, material ORDER BY supply_date) AS supplied
    FROM (
        SELECT location, material, balance_date AS supply_date,
               in_transit + forecasted
                   + CASE WHEN balance_date = DATE '2024-01-15' THEN start_balance ELSE 0 END
                   AS amount
        FROM line_of_balance_filled
    )
    WHERE amount > 0
), demand AS (
    SELECT *, sum(open_qty) OVER (
        PARTITION BY location, material ORDER BY required_date, reservation_id) AS asked
    FROM open_reservations SEMI JOIN line_of_balance_filled USING (location, material)
    WHERE open_qty > 0 AND required_date IS NOT NULL
), taken AS (
    SELECT reservation_id, supply_date, location, material,
           (least(asked, supplied) - greatest(asked - open_qty, supplied - amount))::DECIMAL(18,3)
               AS qty,
           greatest(supply_date - required_date, 0)::INT AS days_late
    FROM demand JOIN supply USING (location, material)
    WHERE qty > 0
)
SELECT * FROM taken
UNION ALL
SELECT reservation_id, NULL, d.location, d.material,
       (open_qty - coalesce(sum(qty), 0))::DECIMAL(18,3) AS remainder, NULL
FROM demand d LEFT JOIN taken USING (reservation_id)
GROUP BY reservation_id, d.location, d.material, open_qty
HAVING remainder > 0
