-- Field 3 as a 32-bit integer when it is an optionally signed ASCII integer, else 0 and bad.
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM rating_lines WHERE regexp_replace(line, '\r$', '') <> ''
), p AS (
  SELECT line_id, NULLIF(f[1], '') AS user_id, NULLIF(f[2], '') AS movie_id, f[3] AS rating_raw,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS v
  FROM l
)
SELECT line_id, user_id, movie_id, rating_raw, CAST(coalesce(v, 0) AS INTEGER) AS rating,
       v IS NULL AS is_bad
FROM p
