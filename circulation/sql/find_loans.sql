-- Each distinct record id text resolved to a stored loan, or why not.
WITH t AS (
    SELECT record_id, regexp_replace(record_id, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s
    FROM (SELECT DISTINCT record_id FROM return_requests)
), p AS (
    SELECT record_id, regexp_full_match(s, '[+-]?[0-9]+') AS num,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS loan_id
    FROM t
), ids AS (SELECT id FROM loans UNION ALL SELECT id FROM loans_v1)
SELECT record_id, loan_id,
       CASE WHEN record_id IS NULL THEN 'Record not found'
            WHEN NOT num THEN 'Invalid request'
            WHEN loan_id IS NULL OR loan_id NOT IN (SELECT id FROM ids) THEN 'Record not found'
            ELSE 'found' END AS status
FROM p
