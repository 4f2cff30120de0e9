-- uses: reservation_merge
-- The reservations that are open once the change log has been applied.
SELECT *
FROM reservation_merge
WHERE required_qty <> withdrawn_qty
  AND storage_location NOT LIKE 'Q%'
  AND (production_order <> '' OR planned_order <> '')
  AND deleted_flag <> 'X'
  AND final_issue_flag <> 'X'
