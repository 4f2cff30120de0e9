-- uses: carry_forward
SELECT d.* REPLACE (
    CASE WHEN d.balance_date > DATE '2024-01-15' THEN c.start_balance ELSE d.start_balance END
        AS start_balance
), coalesce(d.balance_date > DATE '2024-01-15', false) AND 1 < (
    SELECT count(DISTINCT [y.end_balance]) FROM daily_balance y
    WHERE y.location = d.location AND y.material = d.material
      AND y.balance_date + 1 = d.balance_date
) AS conflict
FROM daily_balance d LEFT JOIN carry_forward c USING (location, material, balance_date)
