-- Rows, distinct rows, repeats and NULL counts per table and run date.
SELECT 'post_history' AS table_name, a.created_date, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated_rows,
       a.null_author, a.null_subreddit, a.null_score
FROM (SELECT created_date, count(*) AS rows, count(*) FILTER (WHERE author IS NULL) AS null_author,
             count(*) FILTER (WHERE subreddit IS NULL) AS null_subreddit, count(*) FILTER (WHERE score IS NULL) AS null_score
      FROM post_history GROUP BY created_date) a
JOIN (SELECT created_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM post_history) GROUP BY created_date) d
  ON a.created_date = d.created_date
UNION ALL
SELECT 'gild_history' AS table_name, a.created_date, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated_rows,
       a.null_author, a.null_subreddit, a.null_score
FROM (SELECT created_date, count(*) AS rows, count(*) FILTER (WHERE author IS NULL) AS null_author,
             count(*) FILTER (WHERE subreddit IS NULL) AS null_subreddit, count(*) FILTER (WHERE score IS NULL) AS null_score
      FROM gild_history GROUP BY created_date) a
JOIN (SELECT created_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM gild_history) GROUP BY created_date) d
  ON a.created_date = d.created_date
UNION ALL
SELECT 'award_history' AS table_name, a.created_date, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated_rows,
       a.null_author, a.null_subreddit, a.null_score
FROM (SELECT created_date, count(*) AS rows, count(*) FILTER (WHERE author IS NULL) AS null_author,
             count(*) FILTER (WHERE subreddit IS NULL) AS null_subreddit, count(*) FILTER (WHERE score IS NULL) AS null_score
      FROM award_history GROUP BY created_date) a
JOIN (SELECT created_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM award_history) GROUP BY created_date) d
  ON a.created_date = d.created_date
