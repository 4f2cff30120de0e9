-- uses: balance_steps
WITH RECURSIVE sound AS (
    SELECT location, material, balance_date, min(step)::DECIMAL(18,3) AS step
    FROM balance_steps
    GROUP BY ALL
    HAVING count(DISTINCT step) = 1 AND bool_and(step IS NOT NULL)
), walk AS (
    SELECT location, material, balance_date, step AS end_balance
    FROM sound WHERE balance_date = DATE '2024-01-15'
    UNION ALL
    SELECT s.location, s.material, s.balance_date, w.end_balance + s.step
    FROM walk w JOIN sound s
      ON s.location = w.location AND s.material = w.material
     AND s.balance_date = w.balance_date + 1
)
SELECT * FROM walk
