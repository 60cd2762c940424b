-- Returned loans of the current table per whole days held.
SELECT (epoch_us(returned_date) - epoch_us(borrowed_book)) // 86400000000 AS days_held, count(*) AS loans
FROM loans WHERE returned_date IS NOT NULL AND returned_date >= borrowed_book
GROUP BY 1
