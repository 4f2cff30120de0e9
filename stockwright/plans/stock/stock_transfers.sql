-- uses: running_balance
WITH lows AS (
    SELECT material, location, min(end_balance) AS low FROM running_balance GROUP BY ALL
), spans AS (
    SELECT *, sum(abs(low)) OVER (
        PARTITION BY material, sign(low) ORDER BY abs(low) DESC, location) AS span_end,
        span_end - abs(low) AS span_start
    FROM lows
)
SELECT s.material, s.location AS from_location, d.location AS to_location,
       (least(s.span_end, d.span_end) - greatest(s.span_start, d.span_start))::DECIMAL(18,3) AS qty
FROM spans s JOIN spans d ON d.material = s.material
WHERE s.low > 0 AND d.low < 0 AND qty > 0
