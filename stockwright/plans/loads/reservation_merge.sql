WITH deciding AS (
    SELECT DISTINCT * FROM reservation_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY reservation_id)
)
SELECT * FROM reservations ANTI JOIN deciding USING (reservation_id)
UNION ALL BY NAME
SELECT c.* EXCLUDE (change_id, op, changed_at), r.line_text, c.change_id AS last_change_id
FROM deciding c LEFT JOIN reservations r ON r.reservation_id = c.reservation_id
WHERE c.op <> 'D'
