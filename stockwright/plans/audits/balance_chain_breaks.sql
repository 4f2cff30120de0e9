-- uses: balance_steps
WITH calendar AS (
    SELECT location, material,
           unnest(generate_series(DATE '2024-01-15', max(balance_date), INTERVAL 1 DAY))::DATE
               AS balance_date
    FROM balance_steps GROUP BY location, material
), days AS (
    SELECT location, material, balance_date,
           CASE WHEN count(s.material) = 0 AND balance_date = DATE '2024-01-15' THEN 'no_anchor'
                WHEN count(s.material) = 0 THEN 'gap'
                WHEN bool_or(step IS NULL) THEN 'null_value'
                WHEN count(DISTINCT step) > 1 THEN 'conflict' END AS fault
    FROM calendar LEFT JOIN balance_steps s USING (location, material, balance_date)
    GROUP BY location, material, balance_date
), breaks AS (
    SELECT location, material, min(balance_date) AS break_date,
           arg_min(fault, balance_date) AS reason
    FROM days WHERE fault IS NOT NULL GROUP BY ALL
)
SELECT location, material, break_date, reason, count(*) AS affected_rows
FROM breaks JOIN balance_steps USING (location, material)
WHERE balance_date >= break_date
GROUP BY ALL
