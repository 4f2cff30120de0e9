-- uses: bom_acyclic_links
-- Every length of chain between two materials, including 0 from a material to itself.
WITH RECURSIVE chains AS (
    SELECT material AS above, material AS below, 0 AS length
    FROM (SELECT unnest([parent, component]) AS material FROM bom_acyclic_links)
    UNION
    SELECT above, component, length + 1 FROM chains JOIN bom_acyclic_links ON parent = below
)
SELECT * FROM chains
