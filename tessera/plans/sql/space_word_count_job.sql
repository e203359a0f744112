-- Occurrences of each single-space token, the empty token included.
WITH l AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS s FROM corpus_lines
), t AS (
  SELECT line_id,
         CASE WHEN s <> '' AND rtrim(s, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(s, ' '), ' ') END AS toks
  FROM l
), u AS (
  SELECT line_id, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token FROM t
)
SELECT token AS word, count(*) AS n FROM u GROUP BY 1
