-- Due report of loans and loans_v1 at 2026-07-01 00:00:00 UTC.
WITH l AS (
    SELECT id, name, roll_no, book_title, epoch_us(borrowed_book) AS b, epoch_us(returned_date) AS r
    FROM loans
    UNION ALL
    SELECT id, name, roll_no, book_title, epoch_us(borrowed_book), NULL FROM loans_v1
), d AS (
    SELECT *, b + 7 * 86400000000 AS due,
           coalesce(r, epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) AS e
    FROM l
)
SELECT id, book_title, name AS borrower_name, roll_no AS student_id,
       strftime(make_timestamp(b), '%Y-%m-%d %H:%M:%S') AS borrowed_date,
       strftime(make_timestamp(due), '%Y-%m-%d %H:%M:%S') AS due_date,
       coalesce(strftime(make_timestamp(r), '%Y-%m-%d %H:%M:%S'), 'Not Returned') AS returned_date,
       CASE WHEN e > due AND (e - due) // 86400000000 >= 1
            THEN CAST((e - due) // 86400000000 AS VARCHAR) ELSE 'N/A' END AS days_overdue
FROM d
