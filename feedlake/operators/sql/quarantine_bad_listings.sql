-- Fetches whose body is not a valid listing, with the reason.
SELECT fetch_id, run_date, CASE WHEN NOT json_valid(body) THEN 'malformed' ELSE 'not_listing' END AS reason,
       CAST(length(body) AS INTEGER) AS body_length
FROM listing_pages WHERE NOT (CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data.children') = 'ARRAY', false) ELSE false END) 
