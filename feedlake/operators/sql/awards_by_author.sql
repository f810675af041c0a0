-- Monthly award totals per author and award class.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, author, award_sub_type, award_type,
       CAST(max(score) AS BIGINT) AS score, CAST(sum(coin_price) AS BIGINT) AS total_coin_price,
       CAST(sum(coin_reward) AS BIGINT) AS total_coin_reward, CAST(sum("count") AS BIGINT) AS total_coin_count
FROM award_history
GROUP BY year, month, author, award_sub_type, award_type
