-- Dates in the silver span on which a table got no rows.
WITH d AS (SELECT 'post_history' AS t, created_date FROM post_history UNION SELECT 'gild_history', created_date FROM gild_history
           UNION SELECT 'award_history', created_date FROM award_history),
span AS (SELECT CAST(unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
names AS (SELECT unnest(['post_history', 'gild_history', 'award_history']) AS t)
SELECT names.t AS table_name, span.day AS missing_date FROM names, span
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.t = names.t AND d.created_date = span.day)
