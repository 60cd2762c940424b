-- Every book with '$' and its price with two decimals.
SELECT id, title, author, '$' || CAST(price AS VARCHAR) AS price_label FROM books
