-- Last close and 20-row average volume per ticker of the wide file.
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
)
SELECT Ticker,
       max(Close) FILTER (WHERE Date = (SELECT max(Date) FROM wide_long)) AS LastClose,
       avg(Volume) FILTER (WHERE Date IN (SELECT DISTINCT Date FROM wide_long ORDER BY Date DESC LIMIT 20)) AS AvgDailyVolume,
       CAST(count(Volume) FILTER (WHERE Date IN (SELECT DISTINCT Date FROM wide_long ORDER BY Date DESC LIMIT 20)) AS INTEGER) AS n_volumes
FROM wide_long GROUP BY Ticker
