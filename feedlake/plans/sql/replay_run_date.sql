-- Silver popular rows of the latest bronze run date.
SELECT * FROM (SELECT DISTINCT id AS post_id, author, author_fullname, author_premium, subreddit, subreddit_id,
       created_utc, downs, gilded, is_original_content, is_self, is_video, name, num_comments, num_crossposts,
       permalink, score, CASE WHEN selftext = '' THEN NULL ELSE selftext END AS selftext, selftext_html,
       subreddit_name_prefixed, subreddit_subscribers, subreddit_type, title, total_awards_received, ups,
       upvote_ratio, CAST(year(strptime(dateid, '%Y%m%d')) AS INTEGER) AS year,
       CAST(month(strptime(dateid, '%Y%m%d')) AS INTEGER) AS month,
       CAST(strptime(dateid, '%Y%m%d') AS DATE) AS created_date
FROM post_snapshots) WHERE created_date = (SELECT CAST(strptime(max(dateid), '%Y%m%d') AS DATE) FROM post_snapshots)
