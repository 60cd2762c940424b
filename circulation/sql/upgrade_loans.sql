-- Loans of both schemas in the current six-column schema.
SELECT id, name, roll_no, book_title, borrowed_book, returned_date FROM loans
UNION ALL
SELECT id, name, roll_no, book_title, borrowed_book, CAST(NULL AS TIMESTAMPTZ) FROM loans_v1
