-- All-time deliveries per item, where a repeated header does not multiply.
SELECT order_id, item_no, sum(delivered_qty) AS delivered
FROM delivery_items SEMI JOIN deliveries USING (delivery_id)
GROUP BY ALL
