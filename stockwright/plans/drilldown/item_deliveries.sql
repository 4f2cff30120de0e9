SELECT *, coalesce((
    SELECT sum(delivered_qty) FROM delivery_items d JOIN deliveries USING (delivery_id)
    WHERE d.order_id = i.order_id AND d.item_no = i.item_no
), 0)::DECIMAL(18,3) AS delivered_qty
FROM sales_items i
