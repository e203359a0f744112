-- Positional fields of every non-empty rating line (one trailing CR dropped).
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS s FROM rating_lines
)
SELECT file_path, line_no,
       string_split(s, ',')[1] AS user_id,
       string_split(s, ',')[2] AS movie_id,
       string_split(s, ',')[3] AS rating_raw,
       CAST(len(string_split(s, ',')) AS INTEGER) AS n_fields
FROM l WHERE s <> ''
