-- Row counts of the six monthly gold rollups.
SELECT 'popular_top_authors' AS gold_table, (SELECT count(*) FROM (SELECT DISTINCT year, month, author FROM post_history)) AS row_count
UNION ALL
SELECT 'popular_top_subreddits' AS gold_table, (SELECT count(*) FROM (SELECT DISTINCT year, month, subreddit FROM post_history)) AS row_count
UNION ALL
SELECT 'gildings_top_authors' AS gold_table, (SELECT count(*) FROM (SELECT DISTINCT year, month, author FROM gild_history)) AS row_count
UNION ALL
SELECT 'gildings_top_subreddits' AS gold_table, (SELECT count(*) FROM (SELECT DISTINCT year, month, subreddit FROM gild_history)) AS row_count
UNION ALL
SELECT 'awardings_top_authors' AS gold_table, (SELECT count(*) FROM (SELECT DISTINCT year, month, author, award_sub_type, award_type FROM award_history)) AS row_count
UNION ALL
SELECT 'awardings_top_subreddits' AS gold_table, (SELECT count(*) FROM (SELECT DISTINCT year, month, subreddit, award_sub_type, award_type FROM award_history)) AS row_count
