-- Monthly community score beside the previous calendar month's.
WITH m AS (SELECT year, month, subreddit, CAST(sum(score) AS BIGINT) AS total_score, year * 12 + month - 1 AS idx
           FROM post_history WHERE subreddit IS NOT NULL GROUP BY year, month, subreddit)
SELECT CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, c.subreddit, c.total_score,
       p.total_score AS previous_total_score, c.total_score - p.total_score AS change
FROM m c LEFT JOIN m p ON p.subreddit = c.subreddit AND p.idx = c.idx - 1
