SELECT location,
       CASE WHEN coalesce(material, '') = '' THEN 'no_material'
            WHEN coalesce(required_qty = withdrawn_qty, true) THEN 'nothing_open'
            WHEN required_qty = 0 THEN 'zero_requirement'
            WHEN coalesce(storage_location, 'Q') LIKE 'Q%' THEN 'storage'
            WHEN concat(production_order, planned_order) = '' THEN 'no_order'
            WHEN coalesce(deleted_flag, 'X') = 'X' THEN 'deleted'
            WHEN coalesce(final_issue_flag, 'X') = 'X' THEN 'final_issue'
            WHEN required_date BETWEEN DATE '2023-01-15' AND DATE '2025-07-15' THEN 'included'
            ELSE 'outside_window' END AS reason,
       count(*) AS line_count,
       coalesce(sum(required_qty - withdrawn_qty), 0)::DECIMAL(18,3) AS open_qty
FROM reservations
GROUP BY ALL
