-- Per posting hour: posts, redelivered, late (> 60 s) and very late (> 2 h) posts, worst delay.
WITH p AS (
  SELECT post_id, CAST(min(created_at) AS TIMESTAMP) AS created_at,
         CAST(min(received_at) AS TIMESTAMP) AS first_received_at, count(*) AS deliveries
  FROM social_posts GROUP BY post_id
), d AS (
  SELECT date_trunc('hour', created_at) AS hour, deliveries,
         (epoch_us(first_received_at) - epoch_us(created_at)) / 1e6 AS delay
  FROM p
)
SELECT hour, count(*) AS n_posts, count(*) FILTER (WHERE deliveries > 1) AS n_redelivered,
       count(*) FILTER (WHERE delay > 60) AS n_late, count(*) FILTER (WHERE delay > 7200) AS n_very_late,
       max(delay) AS max_delay_s
FROM d GROUP BY hour
