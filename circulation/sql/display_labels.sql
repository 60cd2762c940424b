-- Label of every book (title) and loan (name - book_title).
SELECT 'book' AS kind, id, title AS label FROM books
UNION ALL
SELECT 'loan', id, name || ' - ' || book_title FROM loans
UNION ALL
SELECT 'loan', id, name || ' - ' || book_title FROM loans_v1
