-- uses: bom_reach
-- The links that are left once those inside a cycle are dropped.
SELECT parent_material AS parent, component_material AS component,
       sum(qty_per)::DECIMAL(18,3) AS qty_per
FROM bom_links
ANTI JOIN bom_reach ON above = component_material AND below = parent_material
WHERE parent_material <> '' AND component_material <> '' AND qty_per > 0
GROUP BY ALL
