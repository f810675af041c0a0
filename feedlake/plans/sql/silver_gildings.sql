-- Post observations with their tier counters, de-duplicated before zero filling.
SELECT id AS post_id, author, subreddit_id, subreddit, coalesce(gildings.gid_1, 0) AS gild_silver,
       coalesce(gildings.gid_2, 0) AS gild_gold, coalesce(gildings.gid_3, 0) AS gild_platinum, is_video,
       coalesce(score, 0) AS score, CAST(year(strptime(dateid, '%Y%m%d')) AS INTEGER) AS year,
       CAST(month(strptime(dateid, '%Y%m%d')) AS INTEGER) AS month, CAST(strptime(dateid, '%Y%m%d') AS DATE) AS created_date
FROM (SELECT DISTINCT id, author, gildings, is_video, score, subreddit_id, subreddit, dateid FROM post_snapshots)
