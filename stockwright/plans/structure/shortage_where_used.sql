-- uses: running_balance, bom_chains
SELECT location, above AS material, count(DISTINCT below) AS short_components,
       min(balance_date) AS first_short_date,
       first(below ORDER BY balance_date, below) AS blocking_material
FROM running_balance JOIN bom_chains ON below = material
WHERE end_balance < 0 AND length > 0
GROUP BY location, above
