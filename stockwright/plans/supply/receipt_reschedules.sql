-- uses: line_of_balance_filled
WITH days AS (
    SELECT *,
           sum(in_transit) OVER (PARTITION BY location, material ORDER BY balance_date) AS arrived
    FROM line_of_balance_filled LEFT JOIN material_sites USING (location, material)
), receipts AS (
    SELECT location, material, balance_date AS due_date, in_transit AS qty,
           (SELECT min(d.balance_date) FROM days d
            WHERE d.location = r.location AND d.material = r.material
              AND d.end_balance - d.arrived + r.arrived - r.in_transit
                  < greatest(d.safety_stock, 0)) AS need_date
    FROM days r
    WHERE in_transit > 0
)
SELECT *, CASE WHEN need_date < due_date THEN 'expedite' WHEN need_date > due_date THEN 'defer'
               ELSE 'cancel' END AS action
FROM receipts
WHERE need_date IS DISTINCT FROM due_date
