SELECT coalesce(sum(greatest(delivered_qty, 0)), 0)::DECIMAL(18,3) AS shipped_qty,
       coalesce(sum(greatest(-delivered_qty, 0)), 0)::DECIMAL(18,3) AS returned_qty,
       (shipped_qty - returned_qty)::DECIMAL(18,3) AS net_qty
FROM delivery_items
