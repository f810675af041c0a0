-- Ten posts of every run date whose score grew most since last seen.
WITH d AS (SELECT created_date, post_id, max(score) AS score FROM post_history WHERE score IS NOT NULL GROUP BY ALL),
g AS (SELECT created_date, post_id, lag(created_date) OVER w AS previous_date, score - lag(score) OVER w AS gain
      FROM d WINDOW w AS (PARTITION BY post_id ORDER BY created_date)),
r AS (SELECT *, row_number() OVER (PARTITION BY created_date ORDER BY gain DESC, post_id) AS rank
      FROM g WHERE previous_date IS NOT NULL)
SELECT created_date, CAST(rank AS INTEGER) AS rank, post_id, previous_date, CAST(gain AS BIGINT) AS gain FROM r WHERE rank <= 10
