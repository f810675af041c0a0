-- Share of each month's new authors seen again in every later month.
WITH a AS (SELECT DISTINCT author, CAST(date_trunc('month', created_date) AS DATE) AS month
           FROM post_history WHERE author <> '[deleted]'),
c AS (SELECT author, min(month) AS cohort_month FROM a GROUP BY author),
n AS (SELECT cohort_month, count(*) AS cohort_authors FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_authors,
             CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month FROM n),
s AS (SELECT cohort_month, month, count(*) AS active FROM a JOIN c USING (author) GROUP BY ALL)
SELECT cohort_month, month, cohort_authors, coalesce(active, 0) AS active_authors,
       coalesce(active, 0) / cohort_authors AS retention
FROM g LEFT JOIN s USING (cohort_month, month)
