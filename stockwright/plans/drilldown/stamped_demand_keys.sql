-- uses: demand_keys
SELECT *, DATE '2024-01-15' AS planning_date, TIMESTAMPTZ '2024-01-15 00:00:00+00' AS loaded_at
FROM demand_keys
