-- uses: forecast_months
SELECT location, material, demand_type, CASE WHEN false THEN COLUMNS('^m[0-9]{2}') END,
       TIMESTAMPTZ '2024-01-15 00:00:00+00' AS loaded_at
FROM forecast_months
