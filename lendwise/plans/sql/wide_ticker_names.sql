-- Tickers of the wide research file recovered from its column names.
-- DuckDB SQL over the input tables registered as views.
WITH cols AS (
    SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'market_wide'
)
SELECT substr(c.column_name, 1, length(c.column_name) - 6) AS ticker,
       CAST(row_number() OVER (ORDER BY c.ordinal_position) AS INTEGER) AS position,
       EXISTS (SELECT 1 FROM cols v WHERE v.column_name = substr(c.column_name, 1, length(c.column_name) - 6) || '_Volume') AS has_volume
FROM cols c WHERE c.column_name LIKE '%\_Close' ESCAPE '\' AND length(c.column_name) > 6
