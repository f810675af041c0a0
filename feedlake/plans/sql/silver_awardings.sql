-- One row per distinct award kind on each post observation.
WITH e AS (SELECT s.id, s.author, s.score, s.subreddit_id, s.subreddit, s.dateid, unnest(s.all_awardings) AS a
           FROM post_snapshots s),
d AS (SELECT DISTINCT id, author, score, subreddit_id, subreddit, dateid, a.id AS aid, a.name AS aname, a.description,
             a.award_type, a.award_sub_type, a.coin_price, a.coin_reward, a."count" AS cnt, a.icon_url FROM e)
SELECT id AS post_id, author, subreddit_id, subreddit, score, award_sub_type, award_type, coin_price, coin_reward,
       cnt AS "count", description, aid AS id, aname AS name, CAST(year(strptime(dateid, '%Y%m%d')) AS INTEGER) AS year,
       CAST(month(strptime(dateid, '%Y%m%d')) AS INTEGER) AS month, CAST(strptime(dateid, '%Y%m%d') AS DATE) AS created_date
FROM d
