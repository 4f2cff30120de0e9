-- uses: line_of_balance_filled
SELECT material, date_trunc('week', balance_date)::DATE AS week_start,
       sum(start_balance) FILTER (isodow(balance_date) = 1)::DECIMAL(18,3) AS opening_qty,
       sum(in_transit + forecasted)::DECIMAL(18,3) AS supply_qty,
       sum(requirement_a + requirement_b)::DECIMAL(18,3) AS requirement_qty,
       (opening_qty + supply_qty - requirement_qty)::DECIMAL(18,3) AS closing_qty,
       count(DISTINCT location)::INT AS location_count,
       count(DISTINCT location) FILTER (end_balance < 0)::INT AS short_locations
FROM line_of_balance_filled
GROUP BY material, week_start
