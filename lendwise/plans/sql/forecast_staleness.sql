-- Age of each forecast at its book's business date, with a fresh/stale/after_as_of status.
-- DuckDB SQL over the input tables registered as views.
WITH uniq AS (
    SELECT DISTINCT forecast_id, book_id, ticker, produced_at FROM rate_forecasts
),
aged AS (
    SELECT u.forecast_id, u.book_id, u.ticker,
           DATE '1970-01-01' + CAST(epoch_us(u.produced_at) // 86400000000 AS INTEGER) AS produced_on,
           b.as_of
    FROM uniq u JOIN inventory_books b ON b.book_id = u.book_id
)
SELECT forecast_id, book_id, ticker, produced_on, as_of,
       CAST(date_diff('day', produced_on, as_of) AS INTEGER) AS age_days,
       CASE WHEN date_diff('day', produced_on, as_of) < 0 THEN 'after_as_of'
            WHEN date_diff('day', produced_on, as_of) > 1 THEN 'stale'
            ELSE 'fresh' END AS status
FROM aged
