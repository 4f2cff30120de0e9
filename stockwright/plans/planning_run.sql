-- uses: overlay_demand, line_of_balance
SELECT 'demand_forecast' AS table_name, location,
       count(*) FILTER (bucket = 0) AS row_count,
       sum(greatest(qty, 0))::DECIMAL(18,3) AS total_qty,
       0::BIGINT AS unresolved_rows
FROM overlay_demand GROUP BY location
UNION ALL
SELECT 'daily_balance', location, count(*),
       coalesce(sum(end_balance) FILTER (balance_date >= DATE '2024-01-15'), 0)::DECIMAL(18,3),
       count(*) FILTER (balance_date >= DATE '2024-01-15' AND end_balance IS NULL)
FROM line_of_balance GROUP BY location
