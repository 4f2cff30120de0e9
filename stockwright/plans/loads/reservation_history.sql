WITH events AS (
    SELECT *, 'I' AS op FROM reservations
    UNION ALL BY NAME
    SELECT DISTINCT * FROM reservation_changes
), states AS (
    SELECT *, CASE WHEN op <> 'D' THEN json_array(
        location, material, demand_type, required_qty::TEXT, withdrawn_qty::TEXT, required_date,
        storage_location, production_order, planned_order, deleted_flag, final_issue_flag
    ) END AS state
    FROM events
), remaining AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY reservation_id ORDER BY change_id NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY reservation_id ORDER BY change_id NULLS FIRST)
        AS valid_to
    FROM remaining
)
SELECT reservation_id,
       row_number() OVER (PARTITION BY reservation_id ORDER BY change_id NULLS FIRST)::INT
           AS version,
       location, material, demand_type, required_qty, withdrawn_qty, required_date,
       storage_location, production_order, planned_order, deleted_flag, final_issue_flag,
       changed_at AS valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
