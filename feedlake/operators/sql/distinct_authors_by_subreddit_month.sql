-- Exact distinct authors per community and month.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, subreddit, count(DISTINCT author) AS authors
FROM post_history GROUP BY year, month, subreddit
