-- Mean rating per movie where anything but a signed ASCII integer counts as 0.
WITH l AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM rating_lines
  WHERE regexp_replace(line, '\r$', '') <> ''
)
SELECT NULLIF(f[2], '') AS movie_id,
       avg(coalesce(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END, 0))
         AS avg_rating
FROM l GROUP BY 1
