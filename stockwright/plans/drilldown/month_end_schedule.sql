SELECT last_day(schedule_date) AS month_end, count(*) AS line_count,
       coalesce(sum(scheduled_qty), 0)::DECIMAL(18,3) AS scheduled_qty
FROM schedule_lines
GROUP BY ALL
