-- The mixed request log with one row per seq.
SELECT DISTINCT seq, ts, op, name, roll_no, book_title, record_id, book_id, title, author, price
FROM commands
