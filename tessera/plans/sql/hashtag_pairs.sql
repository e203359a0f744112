-- Posts carrying each pair of different hashtags, a < b in byte order.
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text FROM social_posts GROUP BY post_id
), t AS (
  SELECT *, string_split(replace(text, chr(10), ' '), ' ') AS toks FROM p
), tags AS (
  SELECT * EXCLUDE (toks, text, tag), tag FROM (SELECT *, unnest(toks) AS tag FROM t)
  WHERE starts_with(tag, '#')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.post_id) AS n_posts
FROM (SELECT DISTINCT post_id, tag FROM tags) a
JOIN (SELECT DISTINCT post_id, tag FROM tags) b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2
