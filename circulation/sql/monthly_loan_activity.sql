-- Per UTC month of borrowing: loans, returned, returned a whole day late, open.
WITH l AS (
    SELECT borrowed_book, returned_date FROM loans
    UNION ALL
    SELECT borrowed_book, NULL FROM loans_v1
)
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(borrowed_book))) AS DATE) AS month,
       count(*) AS loans, count(returned_date) AS returned,
       count(*) FILTER (WHERE epoch_us(returned_date) - epoch_us(borrowed_book) >= 8 * 86400000000)
           AS returned_late,
       count(*) FILTER (WHERE returned_date IS NULL) AS still_open
FROM l GROUP BY 1
