-- Per run date and community: distinct posts and summed peak scores of on-time pages.
WITH v AS (
  SELECT run_date, body FROM listing_pages
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data.children') = 'ARRAY', false) ELSE false END
    AND epoch_us(fetched_at) < epoch_us(CAST(run_date AS TIMESTAMP) + INTERVAL 2 DAY)),
e AS (SELECT run_date, unnest(json_extract(body, '$.data.children[*].data')) AS p FROM v),
c AS (SELECT run_date, p ->> '$.subreddit' AS subreddit, p ->> '$.id' AS post_id,
             CAST(json_extract(p, '$.score') AS BIGINT) AS score FROM e),
k AS (SELECT run_date, subreddit, post_id, max(score) AS peak FROM c WHERE subreddit IS NOT NULL GROUP BY ALL)
SELECT run_date, subreddit, count(DISTINCT post_id) AS distinct_posts, CAST(sum(peak) AS BIGINT) AS total_score
FROM k GROUP BY run_date, subreddit
