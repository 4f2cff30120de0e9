-- uses: dated_demand
SELECT location, source,
       CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            WHEN age > 7 THEN '8-30' ELSE '1-7' END AS age_band,
       count(*) AS line_count,
       count(DISTINCT material) FILTER (material <> '') AS material_count,
       sum(open_qty)::DECIMAL(18,3) AS open_qty,
       min(due_date) AS oldest_date
FROM (SELECT *, DATE '2024-01-15' - due_date AS age FROM dated_demand)
WHERE age >= 1
GROUP BY ALL
