-- Exact (title, author) groups with two or more rows.
SELECT title, author, count(*) AS copies, min(id) AS min_id, max(id) AS max_id,
       min(price) AS min_price, max(price) AS max_price
FROM books GROUP BY title, author HAVING count(*) >= 2
