-- uses: reservation_pegging
WITH lines AS (
    SELECT reservation_id, bool_or(supply_date IS NULL) AS is_short,
           max(days_late) AS days_late, max(supply_date) AS supply_date
    FROM reservation_pegging GROUP BY reservation_id
)
SELECT CASE WHEN production_order <> '' THEN 'production' ELSE 'planned' END AS order_kind,
       coalesce(nullif(production_order, ''), planned_order) AS order_no,
       count(*) AS line_count,
       count(*) FILTER (is_short) AS short_lines,
       count(*) FILTER (NOT is_short AND days_late > 0) AS late_lines,
       min(required_date) AS need_date,
       CASE WHEN NOT bool_or(is_short) THEN max(supply_date) END AS ready_date
FROM lines JOIN reservations USING (reservation_id)
GROUP BY ALL
