-- Posting minutes in which a tag occurs at least 3 times and at least 3 times its mean
-- count per minute over the preceding hour.
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text,
         CAST(arg_min(created_at, received_at) AS TIMESTAMP) AS created_at
  FROM social_posts GROUP BY post_id
), t AS (
  SELECT date_trunc('minute', created_at) AS window_start,
         unnest(string_split(replace(text, chr(10), ' '), ' ')) AS tag
  FROM p
), c AS (
  SELECT window_start, tag, count(*) AS n FROM t WHERE starts_with(tag, '#') GROUP BY 1, 2
), w AS (
  SELECT window_start, tag, n,
         coalesce(sum(n) OVER (PARTITION BY tag ORDER BY epoch(window_start)
                               RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING), 0) / 60.0 AS trailing_mean
  FROM c
)
SELECT window_start, tag, n, trailing_mean FROM w WHERE n >= 3 AND n >= 3.0 * trailing_mean
