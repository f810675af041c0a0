-- Per run date, how many posts carried each field and gild tier.
WITH p AS (SELECT run_date, unnest(json_extract(body, '$.data.children[*].data')) AS post
           FROM listing_pages WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data.children') = 'ARRAY', false) ELSE false END),
k AS (SELECT run_date, row_number() OVER () AS pid, post FROM p),
f AS (SELECT run_date, pid, unnest(json_keys(post)) AS field FROM k
      UNION SELECT run_date, pid, 'gildings.' || unnest(json_keys(json_extract(post, '$.gildings'))) FROM k
      WHERE json_type(post, '$.gildings') = 'OBJECT'),
t AS (SELECT run_date, count(*) AS posts FROM k GROUP BY run_date)
SELECT f.run_date, field, count(DISTINCT pid) AS posts_with_field, max(t.posts) AS posts
FROM f JOIN t USING (run_date) GROUP BY f.run_date, field
