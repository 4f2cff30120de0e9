-- uses: running_balance
WITH short AS (
    SELECT location, material, min(balance_date) AS first_short_date,
           -min(end_balance) AS short_qty,
           (short_qty::DECIMAL(26,3) * coalesce(min(unit_cost), 0))::DECIMAL(38,5) AS short_value
    FROM running_balance LEFT JOIN material_sites USING (location, material)
    WHERE end_balance < 0 AND balance_date <= DATE '2024-02-14'
    GROUP BY location, material
)
SELECT location,
       row_number() OVER (
           PARTITION BY location ORDER BY short_value DESC, first_short_date, material
       )::INT AS position,
       material, first_short_date, short_qty, short_value
FROM short
QUALIFY position <= 20
