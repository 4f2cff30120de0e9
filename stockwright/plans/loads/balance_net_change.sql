-- uses: running_balance, revised_running_balance
SELECT location, material, balance_date, o.end_balance AS old_end, n.end_balance AS new_end,
       coalesce(new_end < 0 AND (old_end IS NULL OR old_end >= 0), false) AS newly_short
FROM running_balance o FULL JOIN revised_running_balance n USING (location, material, balance_date)
WHERE o.end_balance IS DISTINCT FROM n.end_balance
