-- uses: balance_feed_load
WITH winners AS (
    SELECT * EXCLUDE (line_id, status)
    FROM balance_feed_load
    WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY location, material, balance_date)
)
SELECT *, 'kept' AS action
FROM daily_balance ANTI JOIN winners USING (location, material, balance_date)
UNION ALL BY NAME
SELECT *, 'updated' AS action
FROM winners SEMI JOIN daily_balance USING (location, material, balance_date)
UNION ALL BY NAME
SELECT *, 'inserted' AS action
FROM winners ANTI JOIN daily_balance USING (location, material, balance_date)
