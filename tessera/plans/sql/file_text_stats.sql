-- Per file: lines, lines without words, words, distinct words, longest line in code points.
WITH l AS (
  SELECT file_path, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines
), d AS (
  SELECT file_path, count(DISTINCT word) AS n_distinct
  FROM (SELECT file_path, unnest(w) AS word FROM l) GROUP BY file_path
)
SELECT l.file_path, count(*) AS n_lines, count(*) FILTER (WHERE len(w) = 0) AS n_blank,
       CAST(sum(len(w)) AS BIGINT) AS n_words, coalesce(max(d.n_distinct), 0) AS n_distinct,
       CAST(max(length(line)) AS INTEGER) AS max_chars
FROM l LEFT JOIN d ON d.file_path = l.file_path
GROUP BY l.file_path
