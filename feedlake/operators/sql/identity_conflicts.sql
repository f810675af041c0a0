-- Names and ids with more than one counterpart.
SELECT 'subreddit_id' AS kind, subreddit_id AS value, count(DISTINCT subreddit) AS counterparts FROM post_history
WHERE subreddit_id IS NOT NULL AND subreddit IS NOT NULL GROUP BY subreddit_id HAVING count(DISTINCT subreddit) > 1
UNION ALL
SELECT 'subreddit' AS kind, subreddit AS value, count(DISTINCT subreddit_id) AS counterparts FROM post_history
WHERE subreddit IS NOT NULL AND subreddit_id IS NOT NULL GROUP BY subreddit HAVING count(DISTINCT subreddit_id) > 1
UNION ALL
SELECT 'author' AS kind, author AS value, count(DISTINCT author_fullname) AS counterparts FROM post_history
WHERE author IS NOT NULL AND author_fullname IS NOT NULL GROUP BY author HAVING count(DISTINCT author_fullname) > 1
UNION ALL
SELECT 'author_fullname' AS kind, author_fullname AS value, count(DISTINCT author) AS counterparts FROM post_history
WHERE author_fullname IS NOT NULL AND author IS NOT NULL GROUP BY author_fullname HAVING count(DISTINCT author) > 1
