-- uses: bom_acyclic_links
WITH RECURSIVE paths AS (
    SELECT location, material, material AS reached, greatest(lead_time_days, 0) AS days
    FROM material_sites
    UNION
    SELECT p.location, p.material, component, days + greatest(lead_time_days, 0)
    FROM paths p
    JOIN bom_acyclic_links ON parent = reached
    LEFT JOIN material_sites s ON s.location = p.location AND s.material = component
)
SELECT location, material, min(days) AS lead_time_days, max(days) AS cumulative_days
FROM paths
GROUP BY ALL
