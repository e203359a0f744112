-- User and movie pairs with two or more valid lines; last_rating of the latest line, ties by larger rating.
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
SELECT user_id, movie_id, count(*) AS n_lines, count(DISTINCT rating) AS n_distinct_ratings,
       min(rated_at) AS first_time, max(rated_at) AS last_time,
       arg_max(rating, rated_at * 100 + rating * 2) AS last_rating
FROM valid GROUP BY user_id, movie_id HAVING count(*) >= 2
