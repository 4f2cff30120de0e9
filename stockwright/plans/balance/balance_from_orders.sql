-- uses: line_of_balance_filled, dated_demand
WITH days AS (
    SELECT f.location, f.material, f.balance_date, f.start_balance,
           (f.in_transit + f.forecasted)::DECIMAL(18,3) AS supply_qty,
           coalesce(sum(open_qty) FILTER (source = 'production'), 0)::DECIMAL(18,3)
               AS production_qty,
           coalesce(sum(open_qty) FILTER (source = 'sales'), 0)::DECIMAL(18,3) AS sales_qty
    FROM line_of_balance_filled f
    LEFT JOIN (SELECT * FROM dated_demand WHERE due_date IS NOT NULL) d
      ON d.location = f.location AND d.material = f.material
     AND greatest(d.due_date, DATE '2024-01-15') = f.balance_date
    GROUP BY ALL
)
SELECT * EXCLUDE (start_balance),
       (first(start_balance) OVER w + sum(supply_qty - production_qty - sales_qty) OVER w)
           ::DECIMAL(18,3) AS end_balance
FROM days
WINDOW w AS (PARTITION BY location, material ORDER BY balance_date)
