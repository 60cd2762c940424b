-- Outcome of each return request, with the receipt time printed in UTC.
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
)
SELECT seq, CASE WHEN error IS NULL THEN loan_id END AS id,
       CASE WHEN error IS NULL THEN 'success' ELSE 'error' END AS status, error AS message,
       CASE WHEN error IS NULL THEN strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S') END
           AS returned_date
FROM d
