WITH first AS (
  SELECT post_id, arg_min(text, received_at) AS text, CAST(arg_min(created_at, received_at) AS TIMESTAMP) AS created_at,
         CAST(min(received_at) AS TIMESTAMP) AS received_at
  FROM social_posts GROUP BY post_id
), phrases AS (
  SELECT list_filter(string_split(phrase, ' '), lambda x: x <> '') AS terms FROM track_phrases
), worded AS (
  SELECT *, list_transform(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda x: lower(x)) AS words FROM first
), tags AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, created_at) AS window_start, received_at - created_at > INTERVAL 2 HOUR AS late,
         unnest(string_split(replace(text, chr(10), ' '), ' ')) AS tag
  FROM worded WHERE EXISTS (SELECT 1 FROM phrases WHERE len(terms) > 0 AND list_has_all(words, terms))
), counts AS (
  SELECT window_start, tag, count(*) AS n, count(*) FILTER (NOT late) AS n_on_time
  FROM tags WHERE starts_with(tag, '#') GROUP BY ALL
)
SELECT window_start, count(*) AS n_tags, count(*) FILTER (n <> n_on_time) AS n_changed FROM counts GROUP BY window_start
