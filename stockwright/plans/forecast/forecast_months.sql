-- uses: overlay_demand
-- The published forecast without its load time.
PIVOT (
    SELECT location, material, demand_type, printf('m%02d', bucket) AS month,
           greatest(qty, 0) AS qty
    FROM overlay_demand
)
ON month IN ('m00', 'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09',
             'm10', 'm11', 'm12', 'm13', 'm14', 'm15', 'm16', 'm17', 'm18')
USING max(qty)
