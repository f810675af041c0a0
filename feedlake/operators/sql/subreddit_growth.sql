-- Subscriber growth between each community's first and last days.
WITH d AS (SELECT subreddit_id, created_date, max(subreddit_subscribers) AS v FROM post_history
  WHERE subreddit_id IS NOT NULL AND subreddit_subscribers IS NOT NULL GROUP BY subreddit_id, created_date),
g AS (SELECT subreddit_id, min(created_date) AS first_date, max(created_date) AS last_date,
             arg_min(v, created_date) AS first_subscribers, arg_max(v, created_date) AS last_subscribers FROM d GROUP BY subreddit_id)
SELECT *, CASE WHEN first_subscribers <> 0 THEN last_subscribers / first_subscribers - 1 END AS growth FROM g
