-- Monthly community engagement counting each post once, at its peak.
WITH p AS (SELECT year, month, subreddit, post_id, max(score) AS s, max(num_comments) AS c
           FROM post_history GROUP BY year, month, subreddit, post_id)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, subreddit, count(*) AS distinct_posts,
       CAST(sum(s) AS BIGINT) AS total_peak_score, CAST(sum(c) AS BIGINT) AS total_peak_comments
FROM p GROUP BY year, month, subreddit
