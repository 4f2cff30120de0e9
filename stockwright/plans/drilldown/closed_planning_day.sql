SELECT * REPLACE (
    CASE WHEN balance_date = DATE '2024-01-15'
         THEN opening_actual + in_transit + forecasted - requirement_a - requirement_b
         ELSE end_balance END::DECIMAL(18,3) AS end_balance
)
FROM daily_balance
