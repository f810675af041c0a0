-- Gildings rows by gold gilds, highest first.
SELECT * FROM gild_history ORDER BY gild_gold DESC
