-- Every (id, rule) a catalogue row breaks.
SELECT DISTINCT id, rule FROM (
    SELECT id, 'missing value' AS rule FROM books
        WHERE id IS NULL OR title IS NULL OR author IS NULL OR price IS NULL
    UNION ALL SELECT id, 'empty text' FROM books WHERE title = '' OR author = ''
    UNION ALL SELECT id, 'too long' FROM books WHERE length(title) > 255 OR length(author) > 255
    UNION ALL SELECT id, 'negative price' FROM books WHERE price < 0
    UNION ALL SELECT id, 'duplicate id' FROM books WHERE id IN (
        SELECT id FROM books WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
)
