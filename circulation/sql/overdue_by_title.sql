-- Per exact title: loans, open, late, total and worst days overdue at 2026-07-01 UTC.
WITH l AS (
    SELECT book_title, epoch_us(borrowed_book) AS b, epoch_us(returned_date) AS r FROM loans
    UNION ALL
    SELECT book_title, epoch_us(borrowed_book), NULL FROM loans_v1
), d AS (
    SELECT book_title, r IS NULL AS open,
           CASE WHEN coalesce(r, epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) - (b + 7 * 86400000000)
                     >= 86400000000
                THEN (coalesce(r, epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')) - (b + 7 * 86400000000))
                     // 86400000000 END AS days
    FROM l
)
SELECT book_title, count(*) AS loans, count(*) FILTER (WHERE open) AS open_loans,
       count(days) AS late_loans, coalesce(sum(days), 0)::BIGINT AS days_overdue_sum,
       max(days) AS max_days_overdue
FROM d GROUP BY book_title
