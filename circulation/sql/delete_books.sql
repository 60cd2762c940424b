-- Outcome of each delete request: the first request for an existing id succeeds.
WITH r AS (SELECT DISTINCT seq, book_id FROM delete_requests),
f AS (SELECT book_id, min(seq) AS seq FROM r WHERE book_id IN (SELECT id FROM books) GROUP BY book_id)
SELECT r.seq, r.book_id, CASE WHEN f.seq IS NOT NULL THEN 'success' ELSE 'error' END AS status,
       CASE WHEN f.seq IS NULL THEN 'Record not found' END AS message
FROM r LEFT JOIN f ON f.seq = r.seq
