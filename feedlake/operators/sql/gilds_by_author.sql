-- Monthly gild tier sums per author.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, author,
       CAST(sum(gild_silver) AS BIGINT) AS total_silver_gilds, CAST(sum(gild_gold) AS BIGINT) AS total_gold_gilds,
       CAST(sum(gild_platinum) AS BIGINT) AS total_platinum_gilds,
       CAST(sum(gild_silver) + sum(gild_gold) + sum(gild_platinum) AS BIGINT) AS total_gilds
FROM gild_history
GROUP BY year, month, author
