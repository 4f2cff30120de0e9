WITH rules (host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
located AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM located AS page
LEFT JOIN LATERAL (
  SELECT rules.host || rules.path AS rule, verdict
  FROM rules
  WHERE ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
  ORDER BY length(rules.host || rules.path) DESC, verdict = 'block' DESC
  LIMIT 1) AS best ON true
