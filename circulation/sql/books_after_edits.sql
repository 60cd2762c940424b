-- The catalogue after the admin edits: the last successful edit of each book wins.
WITH r AS (SELECT DISTINCT seq, book_id, title, author, price FROM edit_requests),
p AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(price, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(6,2)) END AS pv FROM r),
c AS (SELECT *, CASE WHEN title IS NULL OR title = '' OR author IS NULL OR author = '' OR price IS NULL OR price = '' THEN 'All fields are required!' WHEN pv IS NULL THEN 'Invalid price' WHEN length(title) > 255 OR length(author) > 255 THEN 'Value too long' END AS error0 FROM p),
d AS (
    SELECT *, coalesce(error0, CASE WHEN book_id NOT IN (SELECT id FROM books) THEN 'Record not found' END) AS error
    FROM c
),
last AS (
    SELECT book_id, arg_max(title, seq) AS title, arg_max(author, seq) AS author, arg_max(pv, seq) AS price
    FROM d WHERE error IS NULL GROUP BY book_id
)
SELECT b.id, coalesce(last.title, b.title) AS title, coalesce(last.author, b.author) AS author,
       coalesce(last.price, b.price) AS price
FROM books b LEFT JOIN last ON last.book_id = b.id
