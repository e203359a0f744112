-- The first validation failure of every rating line, or ok with its rating.
WITH l AS (
  SELECT line_id, file_path, line_no, regexp_replace(line, '\r$', '') AS s,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM rating_lines
), r AS (
  SELECT *, CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS v
  FROM l
), c AS (
  SELECT line_id, file_path, line_no, v,
    CASE WHEN s = '' THEN 'blank'
         WHEN lower(f[1]) IN ('userid', 'user') THEN 'header'
         WHEN len(f) < 4 THEN 'short'
         WHEN len(f) > 4 THEN 'long'
         WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'no_user'
         WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'no_movie'
         WHEN v IS NULL OR v < 0.5 OR v > 5.0 OR floor(v * 2) <> v * 2 THEN 'bad_rating'
         WHEN NOT regexp_full_match(f[4], '[0-9]+') THEN 'bad_time'
         ELSE 'ok' END AS reason
  FROM r
)
SELECT line_id, file_path, line_no, reason, CASE WHEN reason = 'ok' THEN v END AS rating FROM c
