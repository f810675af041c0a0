-- Share of a community's distinct posts in a month that got any gild.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, subreddit,
       count(DISTINCT post_id) AS posts,
       count(DISTINCT CASE WHEN gild_silver + gild_gold + gild_platinum > 0 THEN post_id END) AS gilded_posts,
       count(DISTINCT CASE WHEN gild_silver + gild_gold + gild_platinum > 0 THEN post_id END) / count(DISTINCT post_id) AS gild_rate
FROM gild_history GROUP BY year, month, subreddit
