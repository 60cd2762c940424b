-- Open loans at least one whole day past due at 2026-07-01 00:00:00 UTC.
WITH l AS (
    SELECT id, name, roll_no, book_title, borrowed_book FROM loans WHERE returned_date IS NULL
    UNION ALL
    SELECT id, name, roll_no, book_title, borrowed_book FROM loans_v1
), d AS (
    SELECT *, epoch_us(borrowed_book) + 7 * 86400000000 AS due FROM l
)
SELECT id, name, roll_no, book_title, make_timestamptz(due) AS due_date,
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - due) // 86400000000 AS days_overdue
FROM d
WHERE epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - due >= 86400000000
