WITH d AS (
  SELECT subreddit, post_id, created_date, max(score) AS score, max(total_awards_received) AS awards
  FROM post_history WHERE subreddit IS NOT NULL GROUP BY ALL),
o AS (
  SELECT d.subreddit, d.awards > 0 AS awarded, n.score / d.score AS growth,
         d.created_date - (SELECT min(f.created_date) FROM d f WHERE f.subreddit = d.subreddit AND f.post_id = d.post_id) AS age
  FROM d JOIN d n ON n.subreddit = d.subreddit AND n.post_id = d.post_id AND n.created_date = d.created_date + 1
  WHERE d.score > 0 AND d.awards IS NOT NULL AND n.score IS NOT NULL),
u AS (SELECT subreddit, age, avg(growth) AS usual FROM o WHERE NOT awarded GROUP BY ALL)
SELECT o.subreddit, count(*) AS awarded_days, avg(growth) AS awarded_growth, avg(usual) AS usual_growth
FROM o JOIN u USING (subreddit, age) WHERE awarded GROUP BY o.subreddit
