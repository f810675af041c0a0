-- Each distinct silver popular row once.
SELECT DISTINCT * FROM post_history
