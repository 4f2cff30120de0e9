WITH counts AS (
    SELECT location, material, balance_date, min(opening_actual) AS counted
    FROM daily_balance WHERE balance_date <= DATE '2024-01-15'
    GROUP BY ALL HAVING count(DISTINCT opening_actual) = 1
), ends AS (
    SELECT location, material, balance_date + 1 AS balance_date, min(end_balance) AS ended
    FROM daily_balance
    GROUP BY ALL HAVING count(DISTINCT end_balance) = 1
)
SELECT location, material, count(*)::INT AS compared_days,
       count(*) FILTER (counted <> ended)::INT AS off_days,
       sum(counted - ended)::DECIMAL(18,3) AS net_variance,
       sum(abs(counted - ended))::DECIMAL(18,3) AS abs_variance,
       first(balance_date ORDER BY abs(counted - ended) DESC, balance_date)
           FILTER (counted <> ended) AS worst_date
FROM counts JOIN ends USING (location, material, balance_date)
GROUP BY ALL
