-- Per author: posts, posts matching a tracked phrase, first and last posting time.
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text, arg_min(user_id, received_at) AS user_id,
         CAST(arg_min(created_at, received_at) AS TIMESTAMP) AS created_at
  FROM social_posts GROUP BY post_id
), w AS (
  SELECT post_id, list_transform(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda x: lower(x)) AS words
  FROM p
), ph AS (
  SELECT phrase_id, list_filter(string_split(phrase, ' '), lambda x: x <> '') AS terms FROM track_phrases
), tr AS (
  SELECT DISTINCT w.post_id FROM w, ph WHERE list_has_all(w.words, ph.terms)
)
SELECT p.user_id, count(*) AS n_posts, count(tr.post_id) AS n_tracked,
       min(p.created_at) AS first_post_at, max(p.created_at) AS last_post_at
FROM p LEFT JOIN tr ON tr.post_id = p.post_id
GROUP BY p.user_id
