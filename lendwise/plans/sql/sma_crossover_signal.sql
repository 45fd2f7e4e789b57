-- 5/20-date moving-average crossover signal on the aligned panel.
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
    SELECT *, filled_close / NULLIF(lag(filled_close, 1) OVER w, 0) - 1 AS price_return
    FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
),
smas AS (
    SELECT *,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_short,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_long
    FROM returns
    WINDOW w5 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
signals AS (
    SELECT *, CAST(CASE WHEN sma_short > sma_long THEN 1 ELSE 0 END AS INTEGER) AS signal FROM smas
),
strat AS (
    SELECT *, lag(signal) OVER w AS prev_signal,
           coalesce(lag(signal) OVER w * price_return, 0.0) AS strategy_return
    FROM signals WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
),
strat_cum AS (
    SELECT *, product(1 + strategy_return) OVER (PARTITION BY ticker ORDER BY bar_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
    FROM strat
)
SELECT ticker, bar_date, sma_short, sma_long, signal FROM signals
