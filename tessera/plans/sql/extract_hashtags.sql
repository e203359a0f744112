-- Every hashtag occurrence of each post's earliest delivery, with its token position.
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text FROM social_posts GROUP BY post_id
), t AS (
  SELECT post_id, string_split(replace(text, chr(10), ' '), ' ') AS toks FROM p
), u AS (
  SELECT post_id, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS tag FROM t
)
SELECT post_id, CAST(pos AS INTEGER) AS pos, tag FROM u WHERE starts_with(tag, '#')
