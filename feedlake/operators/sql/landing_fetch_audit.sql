-- Per run date: fetches, valid, empty, invalid, duplicated and late ones, and their posts.
WITH f AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data.children') = 'ARRAY', false) ELSE false END, false) AS ok FROM listing_pages),
ids AS (SELECT run_date, unnest(json_extract_string(body, '$.data.children[*].data.id')) AS id FROM f WHERE ok)
SELECT run_date, count(*) AS fetches, count(*) FILTER (WHERE ok) AS valid_fetches,
       count(*) FILTER (WHERE ok AND CASE WHEN ok THEN json_array_length(body, '$.data.children') END = 0) AS empty_listings,
       count(*) FILTER (WHERE NOT ok) AS invalid_fetches,
       count(*) - count(DISTINCT body) AS duplicate_bodies,
       count(*) FILTER (WHERE epoch_us(fetched_at) >= epoch_us(CAST(run_date AS TIMESTAMP) + INTERVAL 1 DAY)) AS late_fetches,
       CAST(coalesce(sum(CASE WHEN ok THEN json_array_length(body, '$.data.children') END) FILTER (WHERE ok), 0) AS BIGINT) AS posts,
       coalesce((SELECT count(DISTINCT id) FROM ids WHERE ids.run_date = f.run_date), 0) AS distinct_posts
FROM f GROUP BY run_date
