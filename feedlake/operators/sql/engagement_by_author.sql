-- Monthly engagement sums per author.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, author,
       CAST(sum(downs) AS BIGINT) AS total_downs, CAST(sum(gilded) AS BIGINT) AS total_gilded,
       CAST(sum(num_crossposts) AS BIGINT) AS total_num_crossposts, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(sum(total_awards_received) AS BIGINT) AS total_awards_received, CAST(sum(ups) AS BIGINT) AS total_ups
FROM post_history
GROUP BY year, month, author
