-- Distinct posts per community and month and how many had each format flag.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, subreddit,
       count(DISTINCT post_id) AS posts,
       count(DISTINCT CASE WHEN is_video THEN post_id END) AS video_posts,
       count(DISTINCT CASE WHEN is_self THEN post_id END) AS self_posts,
       count(DISTINCT CASE WHEN is_original_content THEN post_id END) AS oc_posts,
       count(DISTINCT CASE WHEN author_premium THEN post_id END) AS premium_author_posts
FROM post_history GROUP BY year, month, subreddit
