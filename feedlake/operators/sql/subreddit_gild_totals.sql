-- All-time gild totals per community.
SELECT subreddit,
       CAST(coalesce(sum(gild_silver), 0) AS BIGINT) AS total_silver_gilds,
       CAST(coalesce(sum(gild_gold), 0) AS BIGINT) AS total_gold_gilds,
       CAST(coalesce(sum(gild_platinum), 0) AS BIGINT) AS total_platinum_gilds,
       CAST(coalesce(sum(gild_silver), 0) + coalesce(sum(gild_gold), 0) + coalesce(sum(gild_platinum), 0) AS BIGINT) AS total_gilds
FROM gild_history
WHERE subreddit IS NOT NULL
GROUP BY subreddit
