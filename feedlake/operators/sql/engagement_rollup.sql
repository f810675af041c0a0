-- Score totals per (community, author), per community and overall.
SELECT 'subreddit_author' AS level, subreddit, author, count(*) AS observations, CAST(sum(score) AS BIGINT) AS total_score
FROM post_history GROUP BY subreddit, author
UNION ALL
SELECT 'subreddit', subreddit, NULL, count(*), CAST(sum(score) AS BIGINT) FROM post_history GROUP BY subreddit
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(score) AS BIGINT) FROM post_history
