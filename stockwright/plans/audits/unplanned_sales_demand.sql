-- uses: netted_sales, demand_keys
SELECT location, material, demand_type,
       sum(qty)::DECIMAL(18,3) AS total_qty, count(*)::INT AS months, min(bucket) AS first_bucket
FROM netted_sales ANTI JOIN demand_keys USING (location, material, demand_type)
WHERE qty > 0 AND location IS NOT NULL AND material IS NOT NULL AND demand_type IS NOT NULL
GROUP BY ALL
