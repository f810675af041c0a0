-- Post observations whose gilded counter disagrees with their tiers.
WITH k AS (SELECT post_id, created_date FROM post_history UNION SELECT post_id, created_date FROM gild_history),
p AS (SELECT post_id, created_date, max(gilded) AS g FROM post_history GROUP BY ALL),
t AS (SELECT post_id, created_date, max(gild_silver + gild_gold + gild_platinum) AS tt FROM gild_history GROUP BY ALL),
j AS (SELECT k.post_id, k.created_date, p.g AS gilded, t.tt AS tier_total
      FROM k LEFT JOIN p USING (post_id, created_date) LEFT JOIN t USING (post_id, created_date))
SELECT * FROM j WHERE (gilded IS NULL) <> (tier_total IS NULL) OR (gilded IS NOT NULL AND tier_total IS NOT NULL AND gilded <> tier_total)
