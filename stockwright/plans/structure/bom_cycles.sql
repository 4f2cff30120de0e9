-- uses: bom_reach
SELECT there.above AS material, min(there.below) AS cycle_group, count(*) AS group_size
FROM bom_reach there JOIN bom_reach back ON back.above = there.below AND back.below = there.above
GROUP BY there.above
