WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, source, text, md5(coalesce(text, '')) AS page,
    string_split(text, chr(10)) AS lines
  FROM documents),
lines AS (
  SELECT *, trim(replace(replace(line, chr(13), ''), chr(9), ' '), ' ') AS plain
  FROM (
    SELECT row_no, source, page, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM docs)),
hosts AS (SELECT source, count(DISTINCT page) AS host_pages FROM docs GROUP BY source),
judged AS (
  SELECT row_no, line, line_no, count(DISTINCT page) OVER same_line AS pages,
    plain <> '' AND pages >= 5 AND pages / host_pages > 0.01 AS is_boilerplate
  FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
  WINDOW same_line AS (PARTITION BY lines.source, plain)),
stripped AS (
  SELECT row_no, count(*) FILTER (is_boilerplate) AS removed,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text
  FROM judged GROUP BY row_no)
SELECT doc_id, source, stripped.text, coalesce(removed, 0) AS lines_removed
FROM docs LEFT JOIN stripped USING (row_no)
