SELECT balance_date,
       rank() OVER (ORDER BY balance_date)::INT AS position,
       count(*) AS row_count,
       count(DISTINCT (location, material)) FILTER (location IS NOT NULL AND material IS NOT NULL)
           AS series_count
FROM daily_balance
WHERE balance_date > DATE '2024-01-15'
GROUP BY balance_date
ORDER BY balance_date
