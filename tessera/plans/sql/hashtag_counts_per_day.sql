-- Hashtag occurrences per UTC posting date.
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text, CAST(arg_min(created_at, received_at) AS TIMESTAMP) AS created_at FROM social_posts GROUP BY post_id
), t AS (
  SELECT *, string_split(replace(text, chr(10), ' '), ' ') AS toks FROM p
), tags AS (
  SELECT * EXCLUDE (toks, text, tag), tag FROM (SELECT *, unnest(toks) AS tag FROM t)
  WHERE starts_with(tag, '#')
)
SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS n FROM tags GROUP BY 1, 2
