-- uses: line_of_balance_filled
WITH days AS (
    SELECT *, sum(greatest(requirement_a + requirement_b, 0))
        OVER (PARTITION BY location, material ORDER BY balance_date) AS needed
    FROM line_of_balance_filled
)
SELECT d.location, d.material, d.balance_date, d.end_balance,
       count(*) FILTER (later.needed - d.needed <= d.end_balance)::INT AS cover_days,
       d.end_balance >= 0 AND cover_days = count(later.balance_date) AS lasts_to_end
FROM days d
LEFT JOIN days later
  ON later.location = d.location AND later.material = d.material
 AND later.balance_date > d.balance_date
GROUP BY d.location, d.material, d.balance_date, d.end_balance
