-- Validity intervals of each community's subscriber count.
WITH d AS (SELECT subreddit_id, created_date, max(subreddit_subscribers) AS v FROM post_history
  WHERE subreddit_id IS NOT NULL AND subreddit_subscribers IS NOT NULL GROUP BY subreddit_id, created_date),
s AS (SELECT *, lag(v) OVER (PARTITION BY subreddit_id ORDER BY created_date) AS pv FROM d)
SELECT subreddit_id, created_date AS valid_from,
       lead(created_date) OVER (PARTITION BY subreddit_id ORDER BY created_date) AS valid_to, v AS subscribers
FROM s WHERE pv IS NULL OR pv <> v
