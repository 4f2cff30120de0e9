-- uses: demand_keys, production_demand, sales_demand
SELECT location, material, demand_type, bucket,
       coalesce(p.qty, 0) AS production_qty,
       coalesce(s.qty, 0) AS sales_qty,
       coalesce(s.qty, 0) AS qty
FROM (SELECT *, unnest(range(19))::INT AS bucket FROM demand_keys)
LEFT JOIN production_demand p USING (location, material, demand_type, bucket)
LEFT JOIN sales_demand s USING (location, material, demand_type, bucket)
