-- uses: line_of_balance_filled
WITH delayed AS (
    SELECT d.location, d.material, d.delay_days, d.balance_date, d.end_balance AS base_end,
           first(d.start_balance) OVER w + sum(
               coalesce(sent.in_transit, 0) + d.forecasted - d.requirement_a - d.requirement_b
           ) OVER w AS late_end
    FROM (SELECT *, unnest([3, 7, 14]) AS delay_days FROM line_of_balance_filled) d
    LEFT JOIN line_of_balance_filled sent
      ON sent.location = d.location AND sent.material = d.material
     AND sent.balance_date = d.balance_date - d.delay_days
    WINDOW w AS (PARTITION BY d.location, d.material, d.delay_days ORDER BY d.balance_date)
)
SELECT location, material, delay_days,
       count(*) FILTER (base_end < 0)::INT AS base_short_days,
       count(*) FILTER (late_end < 0)::INT AS short_days,
       min(balance_date) FILTER (late_end < 0) AS first_short_date,
       min(late_end)::DECIMAL(18,3) AS lowest_balance
FROM delayed
GROUP BY ALL
HAVING short_days > base_short_days
