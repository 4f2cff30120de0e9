-- Every pair of materials in which the first contains the second, at any depth.
WITH RECURSIVE links AS (
    SELECT parent_material AS parent, component_material AS component
    FROM bom_links
    WHERE parent_material <> '' AND component_material <> '' AND qty_per > 0
), reach AS (
    SELECT parent AS above, component AS below FROM links
    UNION
    SELECT above, component FROM reach JOIN links ON parent = below
)
SELECT * FROM reach
