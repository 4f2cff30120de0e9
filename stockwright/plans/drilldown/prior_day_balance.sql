SELECT DISTINCT location, material, balance_date + 1 AS balance_date, end_balance FROM daily_balance
