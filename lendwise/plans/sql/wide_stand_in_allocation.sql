-- Daily single-book allocation on the wide research file with today's rate as the forecast.
-- DuckDB SQL over the input tables registered as views.
WITH wide_cells AS (
    SELECT * FROM market_wide UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (Date))))
),
wide_split AS (
    SELECT Date,
           regexp_replace(col, '_(Close|Volume)$', '') AS Ticker,
           CASE WHEN col LIKE '%\_Close' ESCAPE '\' THEN 'Close' ELSE 'Volume' END AS measure,
           CASE WHEN isnan(val) THEN NULL ELSE val END AS val
    FROM wide_cells
    WHERE col LIKE '%\_Close' ESCAPE '\' OR col LIKE '%\_Volume' ESCAPE '\'
),
wide_long AS (
    SELECT CAST(Date AS DATE) AS Date, Ticker,
           max(val) FILTER (WHERE measure = 'Close') AS Close,
           CAST(max(val) FILTER (WHERE measure = 'Volume') AS BIGINT) AS Volume
    FROM wide_split
    GROUP BY Date, Ticker
    HAVING count(*) FILTER (WHERE measure = 'Close') > 0
),
wpanel AS (
    SELECT Ticker AS ticker, Date AS bar_date, Close AS close, Volume AS volume FROM wide_long
),
filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_close
    FROM wpanel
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
wide_stats AS (
    SELECT Ticker,
           max(Close) FILTER (WHERE Date = (SELECT max(Date) FROM wide_long)) AS LastClose,
           avg(Volume) FILTER (WHERE Date IN (SELECT DISTINCT Date FROM wide_long ORDER BY Date DESC LIMIT 20)) AS AvgDailyVolume
    FROM wide_long GROUP BY Ticker
),
preds AS (
    SELECT l.Ticker, l.SyntheticBorrowRate AS PredictedBorrowRate, s.LastClose, s.AvgDailyVolume
    FROM latest l JOIN wide_stats s ON s.Ticker = l.Ticker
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
                  ORDER BY PredictedBorrowRate DESC NULLS LAST, Ticker
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS AllocationShares
    FROM bounded
)
SELECT Ticker, PredictedBorrowRate, LastClose, AvgDailyVolume, AllocationShares FROM filled_book
