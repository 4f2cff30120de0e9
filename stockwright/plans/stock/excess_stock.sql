-- uses: running_balance
SELECT location, material, count(*)::INT AS projected_days, min(end_balance) AS lowest_balance,
       (lowest_balance - greatest(safety_stock, 0))::DECIMAL(18,3) AS excess_qty,
       (excess_qty::DECIMAL(26,3) * unit_cost)::DECIMAL(38,5) AS excess_value
FROM running_balance LEFT JOIN material_sites USING (location, material)
GROUP BY location, material, safety_stock, unit_cost
HAVING excess_qty > 0
