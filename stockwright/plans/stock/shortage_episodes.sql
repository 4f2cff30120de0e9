-- uses: running_balance
WITH short AS (
    SELECT *, balance_date - row_number() OVER (
        PARTITION BY location, material ORDER BY balance_date)::INT AS island
    FROM (
        SELECT *, max(balance_date) OVER (PARTITION BY location, material) AS final_date
        FROM running_balance
    )
    WHERE end_balance < 0
)
SELECT location, material, min(balance_date) AS first_date, max(balance_date) AS last_date,
       (last_date - first_date + 1)::INT AS days, min(end_balance) AS worst_balance,
       first(balance_date ORDER BY end_balance, balance_date) AS worst_date,
       last_date < final_date AS recovered
FROM short
GROUP BY location, material, island, final_date
