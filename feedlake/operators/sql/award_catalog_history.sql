-- Distinct award versions with the dates they were seen.
SELECT id, name, description, award_type, award_sub_type, coin_price, coin_reward,
       min(created_date) AS first_date, max(created_date) AS last_date, count(*) AS award_rows,
       CAST(sum("count") AS BIGINT) AS total_count
FROM award_history WHERE id IS NOT NULL
GROUP BY id, name, description, award_type, award_sub_type, coin_price, coin_reward
