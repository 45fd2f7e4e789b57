-- Seeded standard-normal draw per ticker and date from an MD5 of the key.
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
),
filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_close
    FROM panel
),
returns AS (
    SELECT *,
           filled_close / NULLIF(lag(filled_close, 1) OVER w, 0) - 1 AS price_return,
           filled_close / NULLIF(lag(filled_close, 5) OVER w, 0) - 1 AS momentum
    FROM filled
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
),
vols AS (
    SELECT *,
           CASE WHEN count(price_return) OVER w10 = 10 THEN stddev_samp(price_return) OVER w10 END AS return_vol
    FROM returns
    WINDOW w10 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
hashed AS (
    SELECT *, md5('42' || '|' || ticker || '|' || strftime(bar_date, '%Y-%m-%d')) AS h FROM vols
),
noised AS (
    SELECT * EXCLUDE (h),
           sqrt(-2 * ln((CAST('0x' || substr(h, 1, 8) AS UBIGINT) + 0.5) / 4294967296.0))
             * cos(2 * pi() * ((CAST('0x' || substr(h, 9, 8) AS UBIGINT) + 0.5) / 4294967296.0)) AS z
    FROM hashed
),
rate_rows AS (
    SELECT *, 0.05 * return_vol + 0.03 * momentum + 0.002 * z AS rate FROM noised
),
rates AS (
    SELECT bar_date AS Date, ticker AS Ticker, rate AS SyntheticBorrowRate FROM rate_rows
)
SELECT ticker, bar_date, z, 0.002 * z AS noise FROM rate_rows
