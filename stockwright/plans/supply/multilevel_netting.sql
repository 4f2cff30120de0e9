-- uses: sales_demand, counted_stock, bom_acyclic_links, bom_chains
-- Every pass nets all materials against the pass before; the last one is past the deepest level.
WITH RECURSIVE direct AS (
    SELECT location, material, sum(qty)::DECIMAL(38,3) AS need
    FROM sales_demand WHERE qty > 0 GROUP BY ALL
), passes AS (
    SELECT 0 AS pass, location, material, need AS gross_qty, 0::DECIMAL(18,3) AS stock_qty,
           0::DECIMAL(38,3) AS net_qty
    FROM direct
    UNION ALL
    SELECT pass + 1, location, material, sum(need), coalesce(counted, 0),
           greatest(sum(need) - coalesce(counted, 0), 0)
    FROM (
        SELECT pass, location, material, need FROM passes JOIN direct USING (location, material)
        UNION ALL
        SELECT pass, location, component, round(net_qty * qty_per, 3)
        FROM passes JOIN bom_acyclic_links ON parent = material
    )
    LEFT JOIN counted_stock USING (location, material)
    WHERE pass <= (SELECT coalesce(max(length), 0) FROM bom_chains)
    GROUP BY pass, location, material, counted
)
SELECT * EXCLUDE (pass) FROM passes
WHERE pass = (SELECT max(pass) FROM passes) AND gross_qty > 0
