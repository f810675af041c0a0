-- Ten authors with the highest summed score in every month.
WITH m AS (SELECT year, month, author, CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(ups) AS BIGINT) AS total_ups
           FROM post_history GROUP BY year, month, author),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_score DESC, author) AS rank
      FROM m WHERE author IS NOT NULL AND total_score IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(rank AS INTEGER) AS rank, author, total_score, total_ups
FROM r WHERE rank <= 10
