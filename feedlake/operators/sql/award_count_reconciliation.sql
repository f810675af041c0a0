-- Post observations whose award total disagrees with their award rows.
WITH k AS (SELECT post_id, created_date FROM post_history UNION SELECT post_id, created_date FROM award_history),
p AS (SELECT post_id, created_date, max(total_awards_received) AS tar FROM post_history GROUP BY ALL),
a AS (SELECT post_id, created_date, sum("count") AS c FROM award_history GROUP BY ALL),
j AS (SELECT k.post_id, k.created_date, p.tar AS total_awards_received, CAST(coalesce(a.c, 0) AS BIGINT) AS award_count
      FROM k LEFT JOIN p USING (post_id, created_date) LEFT JOIN a USING (post_id, created_date))
SELECT * FROM j WHERE (total_awards_received IS NULL AND award_count > 0)
   OR (total_awards_received IS NOT NULL AND total_awards_received <> award_count)
