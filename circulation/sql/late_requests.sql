-- Requests received earlier than some request with a smaller seq.
WITH r AS (SELECT DISTINCT seq, ts, op FROM commands), p AS (
    SELECT seq, ts, op, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM r
)
SELECT seq, ts, op, epoch_us(prior) - epoch_us(ts) AS behind_us FROM p WHERE prior > ts
