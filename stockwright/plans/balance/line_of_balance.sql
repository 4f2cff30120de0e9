WITH RECURSIVE flows AS (
    SELECT *, in_transit + forecasted - requirement_a - requirement_b AS net FROM daily_balance
), ends AS (
    SELECT location, material, balance_date, (opening_actual + net)::DECIMAL(18,3) AS new_end
    FROM flows WHERE balance_date = DATE '2024-01-15'
    UNION
    SELECT f.location, f.material, f.balance_date, e.new_end + f.net
    FROM ends e JOIN flows f
      ON f.location = e.location AND f.material = e.material
     AND f.balance_date = e.balance_date + 1
), starts AS (
    SELECT location, material, balance_date + 1 AS balance_date,
           min(new_end) AS new_start, count(*) AS rivals
    FROM ends GROUP BY ALL
)
SELECT location, material, balance_date,
       opening_actual, in_transit, forecasted, requirement_a, requirement_b,
       CASE WHEN balance_date > DATE '2024-01-15' THEN new_start
            ELSE start_balance END AS start_balance,
       CASE WHEN balance_date = DATE '2024-01-15' THEN opening_actual + net
            WHEN balance_date > DATE '2024-01-15' THEN new_start + net
            ELSE end_balance END::DECIMAL(18,3) AS end_balance
FROM flows LEFT JOIN starts USING (location, material, balance_date)
WHERE CASE WHEN rivals > 1 THEN error('Conflicting end balances') ELSE true END
