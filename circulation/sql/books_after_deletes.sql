-- Books whose id no delete request names.
SELECT id, title, author, price FROM books WHERE id NOT IN (SELECT book_id FROM delete_requests)
