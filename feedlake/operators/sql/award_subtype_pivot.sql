-- Award counts per community split by award sub-type.
SELECT subreddit,
       CAST(coalesce(sum(CASE WHEN award_sub_type = 'GLOBAL' THEN "count" END), 0) AS BIGINT) AS global_count,
       CAST(coalesce(sum(CASE WHEN award_sub_type = 'PREMIUM' THEN "count" END), 0) AS BIGINT) AS premium_count,
       CAST(coalesce(sum(CASE WHEN award_sub_type = 'COMMUNITY' THEN "count" END), 0) AS BIGINT) AS community_count,
       CAST(coalesce(sum(CASE WHEN award_sub_type = 'APPRECIATION' THEN "count" END), 0) AS BIGINT) AS appreciation_count,
       CAST(coalesce(sum(CASE WHEN award_sub_type = 'GROUP' THEN "count" END), 0) AS BIGINT) AS group_count,
       CAST(coalesce(sum(CASE WHEN award_sub_type IS NULL OR award_sub_type NOT IN
            ('GLOBAL', 'PREMIUM', 'COMMUNITY', 'APPRECIATION', 'GROUP') THEN "count" END), 0) AS BIGINT) AS other_count
FROM award_history WHERE subreddit IS NOT NULL
GROUP BY subreddit
