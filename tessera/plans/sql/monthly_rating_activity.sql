-- Valid ratings, active users and movies and mean rating per UTC month of rating time.
WITH valid AS (
WITH l AS (
  SELECT line_id, file_path, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM rating_lines
), v AS (
  SELECT line_id, file_path, line_no, f,
         CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS r
  FROM l
)
SELECT line_id, file_path, line_no, f[1] AS user_id, f[2] AS movie_id, r AS rating,
       TRY_CAST(f[4] AS BIGINT) AS rated_at
FROM v
WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
  AND regexp_full_match(f[4], '[0-9]+') AND r BETWEEN 0.5 AND 5.0 AND floor(r * 2) = r * 2
)
SELECT CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month,
       count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM valid GROUP BY 1
