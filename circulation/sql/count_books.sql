-- Number of catalogue rows.
SELECT count(*) AS n FROM books
