-- Ten highest-scoring posts of every run date.
WITH b AS (
  SELECT created_date, post_id, score, subreddit, title,
         row_number() OVER (PARTITION BY created_date, post_id
                            ORDER BY score DESC, subreddit DESC NULLS LAST, title DESC NULLS LAST) AS pick
  FROM post_history WHERE score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY created_date ORDER BY score DESC, post_id) AS rank FROM b WHERE pick = 1)
SELECT created_date, CAST(rank AS INTEGER) AS rank, post_id, score, subreddit, title FROM r WHERE rank <= 10
