-- uses: overlay_demand, sales_demand
PIVOT (
    SELECT location, material, demand_type, printf('m%02d', bucket) AS month, qty
    FROM overlay_demand SEMI JOIN sales_demand USING (location, material, demand_type)
)
ON month IN ('m00', 'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09',
             'm10', 'm11', 'm12', 'm13', 'm14', 'm15', 'm16', 'm17', 'm18')
USING max(qty)
