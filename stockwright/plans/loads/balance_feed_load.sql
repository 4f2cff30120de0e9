WITH fields AS (
    SELECT DISTINCT line_id,
           [regexp_replace(field, '^ +| +$', '', 'g') FOR field IN string_split(raw_line, ';')] AS f
    FROM balance_feed
), judged AS (
    SELECT line_id, f,
           CASE WHEN f IS NULL OR len(f) <> 8 THEN 'bad_shape'
                WHEN f[1] = '' OR f[2] = '' THEN 'bad_key'
                WHEN NOT regexp_full_match(f[3], '[0-9]{8}')
                  OR coalesce(year(try_strptime(f[3], '%Y%m%d')), 0) NOT BETWEEN 1900 AND 2999
                    THEN 'bad_date'
                WHEN NOT list_bool_and(
                    [q = '' OR regexp_full_match(q, '-?[0-9]{1,15}(\.[0-9]{1,3})?') FOR q IN f[4:8]]
                ) THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, status, v[1] AS location, v[2] AS material,
       strptime(v[3], '%Y%m%d')::DATE AS balance_date,
       nullif(v[4], '')::DECIMAL(18,3) AS opening_actual,
       nullif(v[5], '')::DECIMAL(18,3) AS in_transit,
       nullif(v[6], '')::DECIMAL(18,3) AS forecasted,
       nullif(v[7], '')::DECIMAL(18,3) AS requirement_a,
       nullif(v[8], '')::DECIMAL(18,3) AS requirement_b
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)
