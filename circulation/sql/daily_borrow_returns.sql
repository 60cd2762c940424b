-- Per UTC date: loans borrowed and returned.
WITH l AS (
    SELECT borrowed_book, returned_date FROM loans
    UNION ALL
    SELECT borrowed_book, NULL FROM loans_v1
), e AS (
    SELECT CAST(make_timestamp(epoch_us(borrowed_book)) AS DATE) AS day, 1 AS b, 0 AS r FROM l
    UNION ALL
    SELECT CAST(make_timestamp(epoch_us(returned_date)) AS DATE), 0, 1 FROM l WHERE returned_date IS NOT NULL
)
SELECT day, sum(b)::BIGINT AS borrowed, sum(r)::BIGINT AS returned FROM e GROUP BY day
