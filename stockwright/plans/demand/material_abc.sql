-- uses: sales_demand
WITH valued AS (
    SELECT location, material, sum(s.qty)::DECIMAL(18,3) AS qty,
           (sum(s.qty) * min(unit_cost))::DECIMAL(38,5) AS value
    FROM sales_demand s JOIN material_sites USING (location, material)
    WHERE s.qty > 0
    GROUP BY location, material
), ranked AS (
    SELECT *, row_number() OVER w AS position, sum(value) OVER w - value AS ahead,
           sum(value) OVER (PARTITION BY location) AS whole
    FROM valued
    WHERE value > 0
    WINDOW w AS (PARTITION BY location ORDER BY value DESC, material)
)
SELECT * EXCLUDE (ahead, whole),
       CASE WHEN ahead < 0.8 * whole THEN 'A' WHEN ahead < 0.95 * whole THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
