-- Outcome of each add-book request; accepted ones get consecutive new ids.
WITH r AS (SELECT DISTINCT seq, title, author, price FROM book_requests),
p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(price, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(6,2)) END AS pv FROM r),
c AS (SELECT *, CASE WHEN title IS NULL OR title = '' OR author IS NULL OR author = '' OR price IS NULL OR price = '' THEN 'All fields are required!' WHEN pv IS NULL THEN 'Invalid price' WHEN length(title) > 255 OR length(author) > 255 THEN 'Value too long' END AS error FROM p),
n AS (
    SELECT *, CASE WHEN error IS NULL THEN (SELECT coalesce(max(id), 0) FROM books)
                   + count(*) FILTER (WHERE error IS NULL) OVER (ORDER BY seq) END AS id
    FROM c
)
SELECT seq, id, CASE WHEN error IS NULL THEN 'success' ELSE 'error' END AS status, error AS message FROM n
