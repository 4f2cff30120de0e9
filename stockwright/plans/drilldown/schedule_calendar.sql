SELECT year(schedule_date)::INT AS year, month(schedule_date)::INT AS month,
       day(schedule_date)::INT AS day, count(*) AS line_count
FROM schedule_lines
GROUP BY schedule_date
