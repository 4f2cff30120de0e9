SELECT * FROM delivery_items i
WHERE NOT EXISTS (
    FROM deliveries h
    WHERE h.delivery_id = i.delivery_id
      AND h.posted_at BETWEEN i.posted_at - INTERVAL 24 HOUR AND i.posted_at + INTERVAL 24 HOUR
)
