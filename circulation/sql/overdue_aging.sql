-- Overdue open loans per lateness bucket at 2026-07-01 00:00:00 UTC.
WITH l AS (
    SELECT borrowed_book FROM loans WHERE returned_date IS NULL
    UNION ALL
    SELECT borrowed_book FROM loans_v1
), d AS (
    SELECT borrowed_book,
           (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - (epoch_us(borrowed_book) + 7 * 86400000000))
           // 86400000000 AS days,
           epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - (epoch_us(borrowed_book) + 7 * 86400000000) AS gap
    FROM l
)
SELECT CASE WHEN days <= 7 THEN '1-7' WHEN days <= 30 THEN '8-30' WHEN days <= 90 THEN '31-90'
            WHEN days <= 365 THEN '91-365' ELSE '366+' END AS bucket,
       count(*) AS loans, min(borrowed_book) AS oldest_borrowed
FROM d WHERE gap >= 86400000000
GROUP BY 1
