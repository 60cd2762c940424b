-- Every date of the borrowing period with its borrows and trailing 7-day total.
WITH l AS (
    SELECT CAST(make_timestamp(epoch_us(borrowed_book)) AS DATE) AS day FROM loans
    UNION ALL
    SELECT CAST(make_timestamp(epoch_us(borrowed_book)) AS DATE) FROM loans_v1
), c AS (SELECT day, count(*) AS n FROM l GROUP BY day),
cal AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c
), f AS (
    SELECT cal.day, coalesce(c.n, 0) AS borrowed FROM cal LEFT JOIN c USING (day)
)
SELECT day, borrowed::BIGINT AS borrowed,
       (sum(borrowed) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::BIGINT AS borrowed_7d
FROM f
