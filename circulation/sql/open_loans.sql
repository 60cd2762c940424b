-- Loans of both schemas without a return time.
SELECT id, name, roll_no, book_title, borrowed_book FROM loans WHERE returned_date IS NULL
UNION ALL
SELECT id, name, roll_no, book_title, borrowed_book FROM loans_v1
