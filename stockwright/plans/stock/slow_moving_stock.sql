-- uses: counted_stock
WITH used AS (
    SELECT location, material, max(required_date) AS last_used_date,
           sum(withdrawn_qty) FILTER (required_date >= DATE '2023-01-16') AS consumed
    FROM reservations
    WHERE withdrawn_qty > 0 AND required_date <= DATE '2024-01-15'
    GROUP BY location, material
)
SELECT location, material, counted AS stock_qty, coalesce(consumed, 0)::DECIMAL(18,3) AS yearly_qty,
       last_used_date,
       ((counted - yearly_qty)::DECIMAL(26,3) * unit_cost)::DECIMAL(38,5) AS surplus_value
FROM counted_stock
LEFT JOIN used USING (location, material)
LEFT JOIN material_sites USING (location, material)
WHERE location IS NOT NULL AND material IS NOT NULL AND counted > yearly_qty
