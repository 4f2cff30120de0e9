-- uses: sales_demand, bom_acyclic_links
WITH RECURSIVE paths AS (
    SELECT location, material, bucket, qty, 1::DOUBLE AS factor, true AS is_direct
    FROM sales_demand WHERE qty > 0
    UNION ALL
    SELECT location, component, bucket, qty, factor * qty_per, false
    FROM paths JOIN bom_acyclic_links ON parent = material
)
SELECT location, material, bucket,
       coalesce(sum(qty) FILTER (is_direct), 0)::DECIMAL(18,3) AS direct_qty,
       coalesce(sum(qty * factor) FILTER (NOT is_direct), 0) AS dependent_qty
FROM paths
GROUP BY ALL
