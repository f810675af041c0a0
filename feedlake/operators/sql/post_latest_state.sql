-- Most recent observation of every post.
SELECT post_id, author, author_fullname, author_premium, subreddit, subreddit_id, created_utc, downs, gilded, is_original_content, is_self, is_video, name, num_comments, num_crossposts, permalink, score, selftext, selftext_html, subreddit_name_prefixed, subreddit_subscribers, subreddit_type, title, total_awards_received, ups, upvote_ratio, year, month, created_date FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY created_date DESC, score DESC NULLS LAST,
                               post_id DESC NULLS LAST, author DESC NULLS LAST, author_fullname DESC NULLS LAST, author_premium DESC NULLS LAST, subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, created_utc DESC NULLS LAST, downs DESC NULLS LAST, gilded DESC NULLS LAST, is_original_content DESC NULLS LAST, is_self DESC NULLS LAST, is_video DESC NULLS LAST, name DESC NULLS LAST, num_comments DESC NULLS LAST, num_crossposts DESC NULLS LAST, permalink DESC NULLS LAST, score DESC NULLS LAST, selftext DESC NULLS LAST, selftext_html DESC NULLS LAST, subreddit_name_prefixed DESC NULLS LAST, subreddit_subscribers DESC NULLS LAST, subreddit_type DESC NULLS LAST, title DESC NULLS LAST, total_awards_received DESC NULLS LAST, ups DESC NULLS LAST, upvote_ratio DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST, created_date DESC NULLS LAST) AS rn
  FROM post_history)
WHERE rn = 1
