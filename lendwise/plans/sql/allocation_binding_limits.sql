-- The limit that bound each allocation row.
-- DuckDB SQL over the input tables registered as views.
WITH forecasts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY forecast_id) AS rn FROM rate_forecasts)
    WHERE rn = 1
),
book_stats AS (
    SELECT book_id, sum(n) AS n_forecasts, max(n) > 1 AS duplicate_ticker
    FROM (SELECT book_id, ticker, count(*) AS n FROM forecasts GROUP BY book_id, ticker)
    GROUP BY book_id
),
checked AS (
    SELECT b.*, coalesce(s.n_forecasts, 0) AS n_forecasts,
           concat_ws(',',
               CASE WHEN b.total_inventory <= 0 THEN 'inventory_not_positive' END,
               CASE WHEN b.cap_fraction IS NULL OR isnan(b.cap_fraction) OR b.cap_fraction < 0 THEN 'cap_fraction_invalid' END,
               CASE WHEN b.liquidity_fraction IS NULL OR isnan(b.liquidity_fraction) OR b.liquidity_fraction < 0 THEN 'liquidity_fraction_invalid' END,
               CASE WHEN s.book_id IS NULL THEN 'no_forecasts' END,
               CASE WHEN coalesce(s.duplicate_ticker, false) THEN 'duplicate_ticker' END) AS reason
    FROM inventory_books b LEFT JOIN book_stats s ON s.book_id = b.book_id
),
caps AS (
    SELECT f.*, b.total_inventory, b.cap_fraction, b.liquidity_fraction,
           CAST(floor(b.cap_fraction * CAST(b.total_inventory AS DOUBLE)) AS BIGINT) AS ticker_cap,
           CASE WHEN b.liquidity_fraction IS NULL THEN NULL
                WHEN f.avg_daily_volume IS NULL OR isnan(f.avg_daily_volume) THEN 0
                ELSE CAST(floor(b.liquidity_fraction * f.avg_daily_volume) AS BIGINT) END AS liquidity_cap
    FROM forecasts f JOIN inventory_books b ON b.book_id = f.book_id
),
caps2 AS (
    SELECT *, CASE WHEN ticker_cap IS NULL OR liquidity_cap IS NULL THEN NULL
                   ELSE greatest(least(ticker_cap, liquidity_cap), 0) END AS cap
    FROM caps
),
valid_rows AS (
    SELECT c.*, CASE WHEN isnan(c.predicted_rate) THEN NULL ELSE c.predicted_rate END AS rate
    FROM caps2 c JOIN checked k ON k.book_id = c.book_id
    WHERE k.reason = ''
),
alloc AS (
    SELECT *, CAST(greatest(0, least(ub, total_inventory - coalesce(sum(ub) OVER (
                  PARTITION BY book_id ORDER BY rate DESC NULLS LAST, ticker
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS shares
    FROM (SELECT *, CASE WHEN rate > 0 THEN cap ELSE 0 END AS ub FROM valid_rows)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY shares DESC, ticker) AS INTEGER) AS alloc_rank
    FROM alloc
),
pnl AS (
    SELECT book_id,
           sum(CASE WHEN shares > 0 THEN rate * shares ELSE 0.0 END) AS expected_pnl,
           CAST(sum(shares) AS BIGINT) AS shares_used,
           CAST(greatest(max(total_inventory) - sum(shares), 0) AS BIGINT) AS unused,
           CAST(count(*) FILTER (WHERE shares > 0) AS INTEGER) AS n_funded
    FROM ranked GROUP BY book_id
)
SELECT book_id, ticker, shares, cap,
       CASE WHEN predicted_rate IS NULL OR isnan(predicted_rate) THEN 'no_rate'
            WHEN predicted_rate <= 0 THEN 'non_positive_rate'
            WHEN shares < cap THEN 'budget'
            WHEN liquidity_cap < ticker_cap OR liquidity_cap = 0 THEN 'liquidity'
            ELSE 'ticker_cap' END AS bound_by
FROM ranked
