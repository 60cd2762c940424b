-- Loan titles equal to no catalogue title, with loan counts.
WITH l AS (SELECT book_title FROM loans UNION ALL SELECT book_title FROM loans_v1)
SELECT book_title, count(*) AS loans FROM l
WHERE book_title NOT IN (SELECT title FROM books WHERE title IS NOT NULL)
GROUP BY book_title
