SELECT location, material, balance_date,
       coalesce(COLUMNS(['in_transit', 'forecasted', 'requirement_a', 'requirement_b']), 0),
       in_transit + forecasted + requirement_a + requirement_b IS NULL AS had_null
FROM daily_balance
