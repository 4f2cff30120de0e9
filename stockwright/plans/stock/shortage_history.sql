WITH RECURSIVE steps AS (
    SELECT planning_date, location, material, balance_date,
           in_transit + forecasted - requirement_a - requirement_b
               + CASE WHEN balance_date = planning_date THEN opening_actual ELSE 0 END AS step
    FROM (SELECT *, DATE '2024-01-01' + unnest(range(15))::INT AS planning_date FROM daily_balance)
    WHERE location IS NOT NULL AND material IS NOT NULL
), sound AS (
    SELECT planning_date, location, material, balance_date, min(step) AS step
    FROM steps
    GROUP BY ALL
    HAVING count(DISTINCT step) = 1 AND bool_and(step IS NOT NULL)
), walk AS (
    SELECT planning_date, location, material, balance_date, step AS balance
    FROM sound WHERE balance_date = planning_date
    UNION ALL
    SELECT s.planning_date, s.location, s.material, s.balance_date, w.balance + s.step
    FROM walk w JOIN sound s
      ON s.planning_date = w.planning_date AND s.location = w.location AND s.material = w.material
     AND s.balance_date = w.balance_date + 1
)
SELECT planning_date, location, material, count(*)::INT AS projected_days,
       min(balance)::DECIMAL(18,3) AS lowest_balance,
       min(balance_date) FILTER (balance < 0) AS first_short_date
FROM walk
GROUP BY ALL
