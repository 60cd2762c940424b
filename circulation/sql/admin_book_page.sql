-- Page 2 of 100 books, newest id first.
SELECT position, id, label FROM (
    SELECT row_number() OVER (ORDER BY id DESC) AS position, id, title AS label FROM books
) WHERE position BETWEEN 101 AND 200
