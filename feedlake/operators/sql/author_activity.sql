-- Per author: distinct posts, communities, active days, first and last date.
SELECT author, count(DISTINCT post_id) AS distinct_posts, count(DISTINCT subreddit) AS distinct_subreddits,
       count(DISTINCT created_date) AS active_days, min(created_date) AS first_date, max(created_date) AS last_date
FROM post_history WHERE author IS NOT NULL GROUP BY author
