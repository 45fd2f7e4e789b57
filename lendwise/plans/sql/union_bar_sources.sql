-- Clean feed bars and wide-file rows stacked with their source.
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
wide_cells AS (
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
)
SELECT 'feed' AS source, ticker AS Ticker, bar_date AS Date, close AS Close, volume AS Volume FROM clean_bars
UNION ALL
SELECT 'wide' AS source, Ticker, Date, Close, Volume FROM wide_long
