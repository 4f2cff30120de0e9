-- uses: prior_day_balance
SELECT location, material, balance_date,
       CASE WHEN count(*) = 1 THEN min(end_balance) END AS start_balance
FROM (SELECT DISTINCT location, material, balance_date FROM daily_balance)
LEFT JOIN prior_day_balance USING (location, material, balance_date)
WHERE location IS NOT NULL AND material IS NOT NULL AND balance_date IS NOT NULL
GROUP BY ALL
