-- Posts and mean peak score per community and UTC creation hour.
WITH p AS (SELECT subreddit, post_id, CAST(((CAST(floor(created_utc / 3600) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
                  max(score) AS peak
           FROM post_history WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL)
SELECT subreddit, hour, count(*) AS posts, avg(peak) AS avg_peak_score FROM p GROUP BY subreddit, hour
