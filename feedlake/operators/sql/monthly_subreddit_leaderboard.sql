-- Five communities with the most gilds in every month.
WITH m AS (SELECT year, month, subreddit, CAST(sum(gild_silver) + sum(gild_gold) + sum(gild_platinum) AS BIGINT) AS total_gilds
           FROM gild_history WHERE subreddit IS NOT NULL GROUP BY year, month, subreddit),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_gilds DESC, subreddit) AS rank FROM m)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(rank AS INTEGER) AS rank, subreddit, total_gilds
FROM r WHERE rank <= 5
