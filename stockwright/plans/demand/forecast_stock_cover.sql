-- uses: overlay_demand, counted_stock
WITH months AS (
    SELECT location, material,
           sum(sum(greatest(qty, 0))) OVER (PARTITION BY location, material ORDER BY bucket)
               AS so_far
    FROM overlay_demand GROUP BY location, material, bucket
)
SELECT location, material, coalesce(counted, 0) AS stock_qty,
       max(so_far)::DECIMAL(18,3) AS demand_qty,
       count(*) FILTER (so_far <= coalesce(counted, 0))::INT AS months_covered,
       greatest(max(so_far - coalesce(counted, 0)), 0)::DECIMAL(18,3) AS uncovered_qty
FROM months LEFT JOIN counted_stock USING (location, material)
GROUP BY ALL
HAVING max(so_far) > 0
