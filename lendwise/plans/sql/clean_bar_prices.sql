-- Ticker, date, close and volume of the clean bars.
-- DuckDB SQL over the input tables registered as views.
WITH raw_winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                                     ORDER BY revision DESC, received_at DESC, record_id DESC) AS rn
        FROM bar_feed)
    WHERE rn = 1
),
clean_bars AS (
    SELECT ticker, bar_date, open, high, low,
           CASE WHEN isnan(close) OR close <= 0 THEN NULL ELSE close END AS close,
           volume, revision, record_id
    FROM raw_winners
)
SELECT ticker, bar_date, close, volume FROM clean_bars
