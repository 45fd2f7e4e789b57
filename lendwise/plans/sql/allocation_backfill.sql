-- The stand-in allocation as of every market date with feature rows.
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
),
window_features AS (
    SELECT Date, Ticker, SyntheticBorrowRate,
           lag(SyntheticBorrowRate, 1) OVER w AS RateLag1,
           lag(SyntheticBorrowRate, 3) OVER w AS RateLag3,
           lag(SyntheticBorrowRate, 5) OVER w AS RateLag5,
           CASE WHEN count(SyntheticBorrowRate) OVER w10 = 10
                THEN stddev_samp(SyntheticBorrowRate) OVER w10 END AS RollingVol,
           SyntheticBorrowRate - lag(SyntheticBorrowRate, 5) OVER w AS Momentum
    FROM rates
    WINDOW w AS (PARTITION BY Ticker ORDER BY Date),
           w10 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
features AS (
    SELECT * FROM window_features
    WHERE SyntheticBorrowRate IS NOT NULL AND RateLag1 IS NOT NULL AND RateLag3 IS NOT NULL
      AND RateLag5 IS NOT NULL AND RollingVol IS NOT NULL AND Momentum IS NOT NULL
),
latest AS (
    SELECT * FROM features WHERE Date = (SELECT max(Date) FROM features)
),
trailing_adv AS (
    SELECT ticker AS Ticker, bar_date AS Date,
           avg(volume) OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS AvgDailyVolume
    FROM panel
),
preds AS (
    SELECT f.Date, f.Ticker, f.SyntheticBorrowRate AS PredictedBorrowRate, t.AvgDailyVolume
    FROM features f LEFT JOIN trailing_adv t ON t.Ticker = f.Ticker AND t.Date = f.Date
),
capped AS (
    SELECT *,
           greatest(least(CAST(floor(0.2 * 1000000.0) AS BIGINT),
                          CASE WHEN AvgDailyVolume IS NULL OR isnan(AvgDailyVolume) THEN 0
                               ELSE CAST(floor(0.05 * AvgDailyVolume) AS BIGINT) END), 0) AS cap
    FROM preds
),
bounded AS (
    SELECT *, CASE WHEN PredictedBorrowRate > 0 AND NOT isnan(PredictedBorrowRate) THEN cap ELSE 0 END AS ub
    FROM capped
),
filled_book AS (
    SELECT *, CAST(greatest(0, least(ub, 1000000 - coalesce(sum(ub) OVER (
                  PARTITION BY Date ORDER BY PredictedBorrowRate DESC NULLS LAST, Ticker
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS AllocationShares
    FROM bounded
)
SELECT Date AS as_of, Ticker, PredictedBorrowRate, AvgDailyVolume, AllocationShares FROM filled_book
