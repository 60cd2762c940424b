-- Each distinct requested book id and whether the catalogue has it.
SELECT d.book_id, b.id IS NOT NULL AS found, b.title, b.author, b.price
FROM (SELECT DISTINCT book_id FROM delete_requests) d LEFT JOIN books b ON b.id = d.book_id
