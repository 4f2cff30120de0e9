SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS hour_start, location,
       count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (op = 'I') AS insert_count,
       count(DISTINCT change_id) FILTER (op = 'D') AS delete_count,
       count(DISTINCT reservation_id) AS reservation_count
FROM reservation_changes
GROUP BY ALL
