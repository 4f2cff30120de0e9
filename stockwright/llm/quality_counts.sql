-- uses: document_words
WITH words AS (
  SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
  FROM document_words),
windows AS (
  SELECT row_no, word_no, list(word) OVER eight AS words
  FROM words
  WINDOW eight AS (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
  QUALIFY count(*) OVER eight = 8),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, words) > 1),
covered AS (
  SELECT row_no, count(DISTINCT word_no) AS covered_words
  FROM (SELECT row_no, unnest(range(word_no, word_no + 8)) AS word_no FROM repeated)
  GROUP BY row_no),
lines AS (
  SELECT row_no, count(*) - count(DISTINCT line) AS later_copies
  FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM document_words)
  WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
  GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
  coalesce(later_copies, 0) AS n_dup_lines, coalesce(covered_words, 0) AS n_repeat_words,
  n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM document_words LEFT JOIN covered USING (row_no) LEFT JOIN lines USING (row_no)
