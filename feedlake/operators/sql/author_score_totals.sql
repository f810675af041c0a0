-- All-time sum of monthly awarded-post scores per author.
SELECT author, CAST(coalesce(sum(score), 0) AS BIGINT) AS score
FROM (SELECT year, month, author, max(score) AS score FROM award_history GROUP BY year, month, author)
WHERE author IS NOT NULL
GROUP BY author
