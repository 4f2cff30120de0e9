-- uses: line_of_balance_filled
WITH RECURSIVE days AS (
    SELECT location, material, balance_date, end_balance, greatest(safety_stock, 0) AS safety,
           greatest(min_lot_qty, 0) AS lot, greatest(lead_time_days, 0) AS lead_days
    FROM line_of_balance_filled LEFT JOIN material_sites USING (location, material)
), walk AS (
    SELECT DISTINCT location, material, DATE '2024-01-14' AS balance_date,
           0::DECIMAL(18,3) AS earlier_qty, 0::DECIMAL(18,3) AS order_qty
    FROM days
    UNION ALL
    SELECT d.location, d.material, d.balance_date, w.earlier_qty + w.order_qty AS on_order,
           CASE WHEN end_balance + on_order < safety
                THEN greatest(safety - end_balance - on_order, lot) ELSE 0 END
    FROM walk w JOIN days d
      ON d.location = w.location AND d.material = w.material
     AND d.balance_date = w.balance_date + 1
)
SELECT location, material, balance_date AS due_date, order_qty,
       (end_balance + earlier_qty + order_qty)::DECIMAL(18,3) AS stock_after,
       balance_date - lead_days AS release_date, release_date < DATE '2024-01-15' AS overdue
FROM walk JOIN days USING (location, material, balance_date)
WHERE order_qty > 0
