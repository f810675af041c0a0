-- First and last day, days seen and score movement of every post.
WITH d AS (SELECT post_id, created_date, max(score) AS s FROM post_history GROUP BY post_id, created_date)
SELECT post_id, min(created_date) AS first_date, max(created_date) AS last_date, CAST(count(*) AS INTEGER) AS days_seen,
       arg_min_null(s, created_date) AS first_score, arg_max_null(s, created_date) AS last_score, max(s) AS max_score
FROM d GROUP BY post_id
