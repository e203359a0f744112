-- User and movie of every non-empty rating line, in file order.
WITH l AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM rating_lines WHERE regexp_replace(line, '\r$', '') <> ''
)
SELECT file_path, line_no, NULLIF(f[1], '') AS user_id, NULLIF(f[2], '') AS movie_id
FROM l ORDER BY file_path, line_no
