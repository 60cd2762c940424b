-- Loans with two or more successful returns in the batch.
WITH r AS (SELECT DISTINCT seq, ts, record_id FROM return_requests),
t AS (SELECT *, regexp_replace(record_id, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM r),
p AS (
    SELECT *, regexp_full_match(s, '[+-]?[0-9]+') AS num,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS loan_id
    FROM t
),
ids AS (SELECT id FROM loans UNION ALL SELECT id FROM loans_v1),
d AS (
    SELECT *, CASE WHEN record_id IS NULL THEN 'Record not found'
                   WHEN NOT num THEN 'Invalid request'
                   WHEN loan_id IS NULL OR loan_id NOT IN (SELECT id FROM ids) THEN 'Record not found'
              END AS error
    FROM p
),
l AS (
    SELECT id, returned_date FROM loans
    UNION ALL
    SELECT id, CAST(NULL AS TIMESTAMPTZ) FROM loans_v1
),
g AS (
    SELECT loan_id, count(*) AS returns, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts
    FROM d WHERE error IS NULL GROUP BY loan_id HAVING count(*) >= 2
)
SELECT g.loan_id AS id, returns, first_ts, last_ts, l.returned_date IS NOT NULL AS was_returned
FROM g JOIN l ON l.id = g.loan_id
