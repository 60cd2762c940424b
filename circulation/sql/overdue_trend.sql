WITH all_loans AS (
  SELECT borrowed_book, returned_date FROM loans
  UNION ALL SELECT borrowed_book, NULL FROM loans_v1
), days AS (
  SELECT CAST(unnest(generate_series(CAST(CAST(min(borrowed_book) AS DATE) AS TIMESTAMP),
                                     TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM all_loans
), spans AS (
  SELECT borrowed_book AS b, coalesce(returned_date, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS r
  FROM all_loans
)
SELECT day, count(b) AS loans_out,
       count(b) FILTER (b + INTERVAL 192 HOUR <= CAST(day + 1 AS TIMESTAMPTZ)) AS overdue
FROM days LEFT JOIN spans
  ON r > b AND b <= CAST(day + 1 AS TIMESTAMPTZ) AND r > CAST(day + 1 AS TIMESTAMPTZ)
GROUP BY day
