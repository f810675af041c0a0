-- Largest awarded-post score per author and month.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, author, CAST(max(score) AS BIGINT) AS score
FROM award_history
GROUP BY year, month, author
