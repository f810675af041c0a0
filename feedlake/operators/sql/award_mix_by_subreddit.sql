-- Award counts per community and class, with each class's share.
WITH c AS (
  SELECT subreddit, award_type, award_sub_type, count(*) AS award_rows,
         CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_count
  FROM award_history WHERE subreddit IS NOT NULL
  GROUP BY subreddit, award_type, award_sub_type)
SELECT *, CASE WHEN sum(total_count) OVER (PARTITION BY subreddit) <> 0
               THEN total_count / sum(total_count) OVER (PARTITION BY subreddit) END AS share
FROM c
