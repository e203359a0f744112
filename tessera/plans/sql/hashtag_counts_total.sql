-- Occurrences and distinct posts per hashtag.
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text FROM social_posts GROUP BY post_id
), t AS (
  SELECT *, string_split(replace(text, chr(10), ' '), ' ') AS toks FROM p
), tags AS (
  SELECT * EXCLUDE (toks, text, tag), tag FROM (SELECT *, unnest(toks) AS tag FROM t)
  WHERE starts_with(tag, '#')
)
SELECT tag, count(*) AS n, count(DISTINCT post_id) AS n_posts FROM tags GROUP BY tag
