SELECT order_id, item_no, coalesce(sum(delivered_qty), 0)::DECIMAL(18,3) AS delivered_qty
FROM delivery_items JOIN deliveries USING (delivery_id)
WHERE order_id IS NOT NULL AND item_no IS NOT NULL
GROUP BY ALL
