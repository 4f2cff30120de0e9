-- uses: sales_demand, forecast_calendar
WITH days AS (
    SELECT bucket, demand_date, count(*) OVER (PARTITION BY bucket) AS day_count,
           demand_date = max(demand_date) OVER (PARTITION BY bucket) AS is_last
    FROM (
        SELECT bucket,
               unnest(generate_series(month_start, last_day, INTERVAL 1 DAY))::DATE AS demand_date
        FROM forecast_calendar
    )
    WHERE isodow(demand_date) <= 5 AND demand_date >= DATE '2024-01-15'
)
SELECT location, material, demand_type, demand_date,
       (0.001 * (thousandths // day_count + is_last::INT * (thousandths % day_count)))
           ::DECIMAL(18,3) AS qty
FROM (SELECT *, (qty::DECIMAL(38,3) * 1000)::BIGINT AS thousandths FROM sales_demand WHERE qty > 0)
JOIN days USING (bucket)
