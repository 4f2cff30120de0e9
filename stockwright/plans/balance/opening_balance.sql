SELECT location, material, opening_actual, start_balance,
       (opening_actual + in_transit + forecasted - requirement_a - requirement_b)::DECIMAL(18,3)
           AS end_balance
FROM daily_balance
WHERE balance_date = DATE '2024-01-15'
