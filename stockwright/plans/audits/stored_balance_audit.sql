WITH judged AS (
    SELECT balance_date,
           (SELECT bool_or(p.end_balance IS DISTINCT FROM t.start_balance)
            FROM daily_balance p
            WHERE p.location = t.location AND p.material = t.material
              AND p.balance_date = t.balance_date - 1) AS bad_start,
           end_balance IS DISTINCT FROM (
               CASE WHEN balance_date <= DATE '2024-01-15'
                    THEN opening_actual ELSE start_balance END
               + in_transit + forecasted - requirement_a - requirement_b) AS bad_end
    FROM daily_balance t
    WHERE location IS NOT NULL AND material IS NOT NULL AND balance_date IS NOT NULL
)
SELECT balance_date, count(*) AS row_count,
       count(*) FILTER (bad_start IS NULL) AS no_prior_rows,
       count(*) FILTER (bad_start) AS bad_start_rows,
       count(*) FILTER (bad_end) AS bad_end_rows
FROM judged
GROUP BY balance_date
