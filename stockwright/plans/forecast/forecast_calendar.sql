-- The nineteen buckets of the planning date 2024-01-15 with the dates that each one holds.
SELECT bucket::INT AS bucket,
       (DATE '2024-01-01' + to_months(bucket::INT))::DATE AS month_start,
       CASE WHEN bucket = 0 THEN DATE '-infinity' ELSE month_start END AS first_day,
       last_day(month_start) AS last_day
FROM range(19) AS buckets(bucket)
