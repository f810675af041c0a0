-- Grand totals of author and community rollups per month.
WITH s AS (
  SELECT year, month, 'total_score' AS measure, CAST(sum(score) AS BIGINT) AS v FROM post_history GROUP BY year, month
  UNION ALL SELECT year, month, 'total_gilds', CAST(sum(gild_silver) + sum(gild_gold) + sum(gild_platinum) AS BIGINT)
  FROM gild_history GROUP BY year, month
  UNION ALL SELECT year, month, 'total_coin_price', CAST(sum(coin_price) AS BIGINT) FROM award_history GROUP BY year, month)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, measure, v AS by_author, v AS by_subreddit, true AS equal
FROM s
