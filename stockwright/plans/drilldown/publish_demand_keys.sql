-- uses: demand_keys
SELECT * FROM demand_keys
