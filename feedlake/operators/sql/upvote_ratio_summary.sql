-- Mean, lowest and highest upvote ratio per community.
SELECT subreddit, count(*) AS observations, avg(upvote_ratio) AS avg_ratio, min(upvote_ratio) AS min_ratio,
       max(upvote_ratio) AS max_ratio
FROM post_history WHERE subreddit IS NOT NULL AND upvote_ratio IS NOT NULL GROUP BY subreddit
