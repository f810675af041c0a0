-- Exact median, 90th and 99th percentile of scores per community.
WITH c AS (SELECT subreddit, score, count(*) AS k FROM post_history
           WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit, score),
w AS (SELECT subreddit, score, sum(k) OVER (PARTITION BY subreddit ORDER BY score) AS cum,
             sum(k) OVER (PARTITION BY subreddit) AS n FROM c)
SELECT subreddit, CAST(max(n) AS BIGINT) AS n_scores,
       min(CASE WHEN cum >= (50 * n + 99) // 100 THEN score END) AS p50,
       min(CASE WHEN cum >= (90 * n + 99) // 100 THEN score END) AS p90,
       min(CASE WHEN cum >= (99 * n + 99) // 100 THEN score END) AS p99
FROM w GROUP BY subreddit
