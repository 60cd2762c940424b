-- The five most borrowed exact titles of each UTC month.
WITH l AS (
    SELECT book_title, borrowed_book FROM loans
    UNION ALL
    SELECT book_title, borrowed_book FROM loans_v1
), c AS (
    SELECT CAST(date_trunc('month', make_timestamp(epoch_us(borrowed_book))) AS DATE) AS month,
           book_title, count(*) AS loans
    FROM l GROUP BY 1, 2
), r AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY loans DESC, book_title ASC)
                       AS INTEGER) AS rank, book_title, loans
    FROM c
)
SELECT * FROM r WHERE rank <= 5
