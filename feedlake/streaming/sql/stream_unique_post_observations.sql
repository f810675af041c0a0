-- First arrival of every (run date, post) among valid landing pages.
WITH v AS (
  SELECT fetch_id, run_date, body FROM listing_pages
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data.children') = 'ARRAY', false) ELSE false END),
e AS (
  SELECT fetch_id, run_date, unnest(json_extract(body, '$.data.children[*].data')) AS p,
         unnest(generate_series(0, CAST(json_array_length(body, '$.data.children') AS BIGINT) - 1)) AS pos
  FROM v),
c AS (
  SELECT run_date, p ->> '$.id' AS post_id, fetch_id, pos, CAST(json_extract(p, '$.score') AS BIGINT) AS score,
         CAST(json_extract(p, '$.num_comments') AS BIGINT) AS num_comments, p ->> '$.subreddit' AS subreddit,
         p ->> '$.author' AS author
  FROM e)
SELECT run_date, post_id, fetch_id, score, num_comments, subreddit, author FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, post_id ORDER BY fetch_id, pos) AS rn FROM c WHERE post_id IS NOT NULL)
WHERE rn = 1
