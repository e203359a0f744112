-- How many users have each number of non-empty rating lines.
SELECT n AS n_ratings, count(*) AS n_users
FROM (SELECT NULLIF(string_split(s, ',')[1], '') AS user_id, count(*) AS n
      FROM (SELECT regexp_replace(line, '\r$', '') AS s FROM rating_lines) WHERE s <> ''
      GROUP BY 1)
GROUP BY n
