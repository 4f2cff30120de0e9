-- Each series' greatest count on the planning date, at least 0.
SELECT location, material, greatest(max(opening_actual), 0) AS counted
FROM daily_balance
WHERE balance_date = DATE '2024-01-15'
GROUP BY ALL
