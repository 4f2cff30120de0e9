SELECT reservation_id, location, material, demand_type, required_date, required_qty, withdrawn_qty
FROM reservations
WHERE storage_location NOT LIKE 'Q%' AND 'X' NOT IN (deleted_flag, final_issue_flag)
