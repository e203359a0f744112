-- Mean sentiment of the posts carrying each hashtag (each tag once per post).
WITH p AS (
  SELECT post_id, arg_min(text, received_at) AS text,
         CAST(arg_min(created_at, received_at) AS TIMESTAMP) AS created_at
  FROM social_posts GROUP BY post_id
), pieces AS (
  SELECT post_id, created_at, text,
         string_split(regexp_replace(text, '([.!?])[ \t\n\v\f\r]+', '\1' || chr(10), 'g'), chr(10)) AS parts
  FROM p
), trimmed AS (
  SELECT post_id, created_at, text,
         list_filter(list_transform(parts, lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')),
                     lambda x: x <> '') AS sents
  FROM pieces
), s AS (
  SELECT post_id, created_at, text, generate_subscripts(sents, 1) - 1 AS sent_idx, unnest(sents) AS sentence
  FROM trimmed
), w AS (
  SELECT post_id, sent_idx, unnest(regexp_extract_all(sentence, '[\p{L}\p{N}_]+')) AS word FROM s
), scored AS (
  SELECT w.post_id, w.sent_idx, sum(l.score) AS total
  FROM w JOIN sentiment_lexicon l ON l.word = lower(w.word)
  GROUP BY 1, 2
), classes AS (
  SELECT s.post_id, s.created_at, s.text, s.sent_idx,
         CAST(greatest(0, least(4, 2 + coalesce(scored.total, 0))) AS INTEGER) AS sentiment
  FROM s LEFT JOIN scored ON scored.post_id = s.post_id AND scored.sent_idx = s.sent_idx
), posts AS (
  SELECT post_id, any_value(created_at) AS created_at, any_value(text) AS text,
         CAST(count(*) AS INTEGER) AS n_sentences, avg(sentiment) AS sentiment
  FROM classes GROUP BY post_id
)
SELECT tag, count(*) AS n_posts, avg(sentiment) AS avg_sentiment
FROM (SELECT DISTINCT post_id, sentiment, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS tag FROM posts)
WHERE starts_with(tag, '#') GROUP BY tag
