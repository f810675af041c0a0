-- Ten posts per run date that drew the most coins in awards, equal awards of a post counted once a date.
WITH p AS (
  SELECT created_date, post_id, count(DISTINCT id) AS award_kinds,
         CAST(coalesce(sum("count"), 0) AS BIGINT) AS award_count,
         CAST(coalesce(sum(coin_price * "count"), 0) AS BIGINT) AS coins
  FROM (SELECT DISTINCT created_date, post_id, id, coin_price, "count" FROM award_history) GROUP BY created_date, post_id),
r AS (SELECT *, row_number() OVER (PARTITION BY created_date ORDER BY coins DESC, award_count DESC, post_id) AS rank FROM p)
SELECT created_date, CAST(rank AS INTEGER) AS rank, post_id, award_kinds, award_count, coins FROM r WHERE rank <= 10
