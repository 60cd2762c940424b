-- Per catalogue title: copies, open loans of that exact title, and the difference.
WITH o AS (
    SELECT book_title AS title FROM loans WHERE returned_date IS NULL
    UNION ALL
    SELECT book_title FROM loans_v1
), oc AS (SELECT title, count(*) AS n FROM o GROUP BY title),
bc AS (SELECT title, count(*) AS copies FROM books GROUP BY title)
SELECT bc.title, bc.copies, coalesce(oc.n, 0) AS open_loans, bc.copies - coalesce(oc.n, 0) AS available
FROM bc LEFT JOIN oc ON bc.title = oc.title
