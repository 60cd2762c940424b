-- Per author: entries and price statistics.
SELECT author, count(*) AS books, min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DECIMAL(18,2)) AS total_price,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM books GROUP BY author
