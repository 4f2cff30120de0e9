-- uses: bom_chains
WITH levels AS (
    SELECT below AS material, max(length) AS level FROM bom_chains GROUP BY below
)
SELECT material, level,
       (SELECT max(length) FROM bom_chains WHERE above = l.material) AS height,
       (SELECT count(DISTINCT above) FROM bom_chains
        WHERE below = l.material AND above IN (SELECT material FROM levels WHERE level = 0))
           AS end_products
FROM levels l
