-- Every ticker on every market date, missing bars explicit.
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
),
market_dates AS (SELECT DISTINCT bar_date FROM clean_bars),
all_tickers AS (SELECT DISTINCT ticker FROM clean_bars),
panel AS (
    SELECT t.ticker, d.bar_date, c.close, c.volume, c.ticker IS NOT NULL AS has_bar
    FROM all_tickers t CROSS JOIN market_dates d
    LEFT JOIN clean_bars c ON c.ticker = t.ticker AND c.bar_date = d.bar_date
)
SELECT ticker, bar_date, close, volume, has_bar FROM panel
