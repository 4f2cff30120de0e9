-- The rows of a series from the planning date on, with what each adds to the balance.
SELECT location, material, balance_date,
       in_transit + forecasted - requirement_a - requirement_b
           + CASE WHEN balance_date = DATE '2024-01-15' THEN opening_actual ELSE 0 END AS step
FROM daily_balance
WHERE location IS NOT NULL AND material IS NOT NULL AND balance_date >= DATE '2024-01-15'
