-- uses: line_of_balance_filled
WITH RECURSIVE days AS (
    SELECT *, end_balance - start_balance AS net FROM line_of_balance_filled
), walk AS (
    SELECT location, material, balance_date, greatest(start_balance, 0) AS start_balance, net
    FROM days WHERE balance_date = DATE '2024-01-15'
    UNION ALL
    SELECT d.location, d.material, d.balance_date, greatest(w.start_balance + w.net, 0), d.net
    FROM walk w JOIN days d
      ON d.location = w.location AND d.material = w.material
     AND d.balance_date = w.balance_date + 1
)
SELECT location, material, balance_date, start_balance,
       greatest(start_balance + net, 0)::DECIMAL(18,3) AS end_balance,
       greatest(-(start_balance + net), 0)::DECIMAL(18,3) AS lost_qty
FROM walk
