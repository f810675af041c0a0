-- Ten communities with the most similar sets of authors, per community.
WITH e AS (SELECT DISTINCT author, subreddit FROM post_history WHERE author <> '[deleted]' AND subreddit IS NOT NULL),
n AS (SELECT subreddit, count(*) AS n FROM e GROUP BY subreddit),
p AS (SELECT x.subreddit, y.subreddit AS other, count(*) AS shared
      FROM e x JOIN e y ON x.author = y.author AND x.subreddit <> y.subreddit GROUP BY ALL),
s AS (SELECT p.subreddit, other, shared, shared / (a.n + b.n - shared) AS similarity
      FROM p JOIN n a ON a.subreddit = p.subreddit JOIN n b ON b.subreddit = other),
r AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY similarity DESC, other) AS rank FROM s)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, other AS similar_subreddit, shared AS shared_authors, similarity
FROM r WHERE rank <= 10
