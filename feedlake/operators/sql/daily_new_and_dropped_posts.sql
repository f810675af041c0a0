-- Per run date: posts, new ones, carried-over ones and dropped ones.
WITH o AS (SELECT DISTINCT post_id, created_date FROM post_history),
dates AS (SELECT created_date, lag(created_date) OVER (ORDER BY created_date) AS prev FROM (SELECT DISTINCT created_date FROM o)),
firsts AS (SELECT post_id, min(created_date) AS f FROM o GROUP BY post_id)
SELECT d.created_date,
       (SELECT count(*) FROM o WHERE o.created_date = d.created_date) AS posts,
       (SELECT count(*) FROM firsts WHERE f = d.created_date) AS new_posts,
       coalesce((SELECT count(*) FROM o a JOIN o b ON a.post_id = b.post_id
                 WHERE a.created_date = d.created_date AND b.created_date = d.prev), 0) AS returning_posts,
       coalesce((SELECT count(*) FROM o b WHERE b.created_date = d.prev AND NOT EXISTS
                 (SELECT 1 FROM o a WHERE a.post_id = b.post_id AND a.created_date = d.created_date)), 0) AS dropped_posts
FROM dates d
