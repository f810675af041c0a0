-- Longest run of consecutive run dates per author, earliest on ties.
WITH n AS (SELECT created_date, row_number() OVER (ORDER BY created_date) AS n FROM (SELECT DISTINCT created_date FROM post_history)),
d AS (SELECT DISTINCT author, created_date FROM post_history WHERE author IS NOT NULL),
i AS (SELECT author, created_date, n - row_number() OVER (PARTITION BY author ORDER BY created_date) AS island
      FROM d JOIN n USING (created_date)),
r AS (SELECT author, count(*) AS len, min(created_date) AS s, max(created_date) AS e FROM i GROUP BY author, island),
b AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY len DESC, s) AS pick,
             sum(len) OVER (PARTITION BY author) AS active FROM r)
SELECT author, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end, CAST(active AS BIGINT) AS active_days
FROM b WHERE pick = 1
