-- uses: dated_demand, forecast_calendar
SELECT location, material, bucket,
       coalesce(sum(open_qty) FILTER (source = 'production'), 0)::DECIMAL(18,3) AS production_qty,
       coalesce(sum(open_qty) FILTER (source = 'sales'), 0)::DECIMAL(18,3) AS sales_qty,
       sum(open_qty)::DECIMAL(18,3) AS total_qty
FROM dated_demand JOIN forecast_calendar ON due_date BETWEEN first_day AND last_day
WHERE location IS NOT NULL AND material <> ''
GROUP BY ALL
