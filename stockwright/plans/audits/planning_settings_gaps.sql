-- uses: dated_demand, bom_chains
WITH own AS (
    SELECT location, material, open_qty FROM dated_demand WHERE material <> ''
    UNION ALL
    SELECT DISTINCT location, material, 0 FROM daily_balance WHERE balance_date >= DATE '2024-01-15'
), pairs AS (
    SELECT location, material, sum(open_qty)::DECIMAL(18,3) AS open_qty
    FROM (FROM own UNION ALL SELECT location, below, 0 FROM own JOIN bom_chains ON above = material)
    WHERE location IS NOT NULL AND material IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT * FROM pairs JOIN material_sites USING (location, material)
)
SELECT location, material,
       CASE WHEN EXISTS (
           FROM material_sites s
           WHERE upper(trim(s.location, ' ')) = upper(trim(p.location, ' '))
             AND upper(trim(s.material, ' ')) = upper(trim(p.material, ' '))
       ) THEN 'misspelled' ELSE 'no_site' END AS gap,
       open_qty
FROM pairs p ANTI JOIN material_sites USING (location, material)
UNION ALL
SELECT location, material, 'no_lead_time', open_qty
FROM known WHERE (lead_time_days > 0) IS NOT TRUE
UNION ALL
SELECT location, material, 'no_safety_stock', open_qty
FROM known WHERE (safety_stock >= 0) IS NOT TRUE
UNION ALL
SELECT location, material, 'no_cost', open_qty
FROM known WHERE (unit_cost > 0) IS NOT TRUE
