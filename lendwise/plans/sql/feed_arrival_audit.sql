-- Per ticker: records, replays, bars, corrections, late first deliveries, longest delay.
-- DuckDB SQL over the input tables registered as views.
WITH arrivals AS (
    SELECT *, CAST(epoch_us(received_at) // 86400000000 AS BIGINT) AS received_day,
           CAST(date_diff('day', DATE '1970-01-01', bar_date) AS BIGINT) AS bar_day
    FROM bar_feed
)
SELECT ticker,
       count(*) AS records,
       count(*) - count(DISTINCT record_id) AS replays,
       count(DISTINCT bar_date) AS bars,
       count(DISTINCT CASE WHEN revision > 0 THEN record_id END) AS corrections,
       count(DISTINCT CASE WHEN revision = 0 AND received_day > bar_day THEN record_id END) AS late_first,
       CAST(max(received_day - bar_day) AS INTEGER) AS max_delay_days
FROM arrivals GROUP BY ticker
