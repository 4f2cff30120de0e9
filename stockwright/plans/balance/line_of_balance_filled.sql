WITH merged AS (
    SELECT location, material, balance_date, true AS present,
           max(opening_actual) AS opening, max(in_transit) AS transit, max(forecasted) AS expected,
           max(requirement_a) AS need_a, max(requirement_b) AS need_b
    FROM daily_balance
    WHERE location IS NOT NULL AND material IS NOT NULL
      AND balance_date BETWEEN DATE '2024-01-15' AND DATE '2025-07-31'
    GROUP BY ALL
), calendar AS (
    SELECT location, material,
           unnest(generate_series(DATE '2024-01-15', max(balance_date), INTERVAL 1 DAY))::DATE
               AS balance_date
    FROM merged GROUP BY location, material
), days AS (
    SELECT location, material, balance_date, present IS NULL AS filled,
           coalesce(opening, 0) AS opening_actual,
           coalesce(transit, 0) AS in_transit, coalesce(expected, 0) AS forecasted,
           coalesce(need_a, 0) AS requirement_a, coalesce(need_b, 0) AS requirement_b,
           in_transit + forecasted - requirement_a - requirement_b AS net
    FROM calendar LEFT JOIN merged USING (location, material, balance_date)
)
SELECT location, material, balance_date, in_transit, forecasted, requirement_a, requirement_b,
       (first(opening_actual) OVER w + sum(net) OVER w - net)::DECIMAL(18,3) AS start_balance,
       (first(opening_actual) OVER w + sum(net) OVER w)::DECIMAL(18,3) AS end_balance,
       filled
FROM days
WINDOW w AS (PARTITION BY location, material ORDER BY balance_date)
