-- Monthly scorecard per author across the three silver tables.
WITH k AS (
  SELECT year, month, author FROM post_history UNION SELECT year, month, author FROM gild_history
  UNION SELECT year, month, author FROM award_history),
p AS (SELECT year, month, author, count(DISTINCT post_id) AS distinct_posts, CAST(sum(score) AS BIGINT) AS total_score,
             CAST(sum(ups) AS BIGINT) AS total_ups FROM post_history GROUP BY ALL),
g AS (SELECT year, month, author, CAST(sum(gild_silver) + sum(gild_gold) + sum(gild_platinum) AS BIGINT) AS total_gilds
      FROM gild_history GROUP BY ALL),
a AS (SELECT year, month, author, CAST(sum(coin_price) AS BIGINT) AS total_coin_price,
             CAST(sum("count") AS BIGINT) AS total_coin_count FROM award_history GROUP BY ALL)
SELECT CAST(k.year AS INTEGER) AS year, CAST(k.month AS INTEGER) AS month, k.author,
       coalesce(p.distinct_posts, 0) AS distinct_posts, p.total_score, p.total_ups, g.total_gilds,
       a.total_coin_price, a.total_coin_count
FROM k
LEFT JOIN p ON p.year = k.year AND p.month = k.month AND p.author IS NOT DISTINCT FROM k.author
LEFT JOIN g ON g.year = k.year AND g.month = k.month AND g.author IS NOT DISTINCT FROM k.author
LEFT JOIN a ON a.year = k.year AND a.month = k.month AND a.author IS NOT DISTINCT FROM k.author
