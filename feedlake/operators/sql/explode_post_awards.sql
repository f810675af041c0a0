-- Every award element of every bronze post with its position.
SELECT s.id AS post_id, s.dateid, CAST(t.i - 1 AS INTEGER) AS position, s.author, s.score, s.subreddit_id, s.subreddit,
       s.all_awardings[t.i].id AS award_id, s.all_awardings[t.i].name AS award_name,
       s.all_awardings[t.i].description AS description, s.all_awardings[t.i].award_type AS award_type,
       s.all_awardings[t.i].award_sub_type AS award_sub_type, s.all_awardings[t.i].coin_price AS coin_price,
       s.all_awardings[t.i].coin_reward AS coin_reward, s.all_awardings[t.i]."count" AS "count",
       s.all_awardings[t.i].subreddit_id AS award_subreddit_id, s.all_awardings[t.i].icon_url AS icon_url
FROM post_snapshots s, LATERAL (SELECT unnest(range(1, len(s.all_awardings) + 1)) AS i) t
