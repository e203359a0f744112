-- Mean rating per movie over files in which every rating is a decimal number.
WITH l AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM clean_rating_lines
  WHERE regexp_replace(line, '\r$', '') <> ''
)
SELECT f[2] AS movie_id, avg(CAST(replace(trim(f[3]), '+', '') AS DOUBLE)) AS avg_rating
FROM l GROUP BY 1
