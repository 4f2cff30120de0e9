WITH compared AS (
    SELECT change_id, reservation_id, c.location, c.material, changed_at, op,
           lag(op, 1, 'I') OVER w AS old_op,
           lag(c.required_date, 1, r.required_date) OVER w AS old_date,
           c.required_date AS new_date
    FROM (SELECT DISTINCT * FROM reservation_changes) c
    LEFT JOIN reservations r USING (reservation_id)
    WINDOW w AS (PARTITION BY reservation_id ORDER BY change_id)
)
SELECT * EXCLUDE (op, old_op), (old_date - new_date)::INT AS days_earlier
FROM compared
WHERE op <> 'D' AND old_op <> 'D' AND days_earlier >= 7
