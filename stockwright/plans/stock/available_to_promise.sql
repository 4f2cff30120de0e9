-- uses: running_balance
SELECT *, (promisable_qty - coalesce(lag(promisable_qty) OVER (
    PARTITION BY location, material ORDER BY balance_date), 0))::DECIMAL(18,3) AS added_qty
FROM (
    SELECT *, greatest(0, min(end_balance) OVER (
        PARTITION BY location, material ORDER BY balance_date
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS promisable_qty
    FROM running_balance
)
