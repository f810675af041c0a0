-- Monthly coins spent and rewarded per community, weighted by count.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, subreddit,
       CAST(coalesce(sum(coin_price * "count"), 0) AS BIGINT) AS coins_spent,
       CAST(coalesce(sum(coin_reward * "count"), 0) AS BIGINT) AS coins_rewarded,
       count(*) AS award_rows
FROM award_history
GROUP BY year, month, subreddit
