-- uses: netted_sales, demand_keys
SELECT * FROM netted_sales JOIN demand_keys USING (location, material, demand_type)
