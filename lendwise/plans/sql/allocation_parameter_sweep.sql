-- Shares used and expected lending income per book under a grid of cap and liquidity fractions.
-- DuckDB SQL over the input tables registered as views.
WITH forecasts AS (
    SELECT DISTINCT forecast_id, book_id, ticker, avg_daily_volume,
           CASE WHEN isnan(predicted_rate) THEN NULL ELSE predicted_rate END AS rate
    FROM rate_forecasts
),
usable AS (
    SELECT b.book_id, b.total_inventory
    FROM inventory_books b JOIN forecasts f USING (book_id)
    WHERE b.total_inventory > 0
    GROUP BY ALL HAVING count(*) = count(DISTINCT f.ticker)
),
tried AS (
    SELECT * FROM usable,
        (SELECT unnest([0.1, 0.2, 0.5]::DOUBLE[]) AS cap_fraction),
        (SELECT unnest([0.02, 0.05, 0.1]::DOUBLE[]) AS liquidity_fraction)
),
wanted AS (
    SELECT t.*, f.ticker, f.rate,
           CASE WHEN f.rate > 0 AND NOT isnan(f.avg_daily_volume)
                THEN greatest(0, CAST(least(floor(cap_fraction * CAST(total_inventory AS DOUBLE)),
                                            floor(liquidity_fraction * f.avg_daily_volume)) AS BIGINT))
                ELSE 0 END AS most
    FROM tried t JOIN forecasts f USING (book_id)
),
given AS (
    SELECT *, greatest(0, least(most, total_inventory - coalesce(sum(most) OVER (
                  PARTITION BY book_id, cap_fraction, liquidity_fraction ORDER BY rate DESC NULLS LAST, ticker
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS shares
    FROM wanted
)
SELECT book_id, cap_fraction, liquidity_fraction, CAST(sum(shares) AS BIGINT) AS shares_used,
       sum(CASE WHEN shares > 0 THEN rate * shares ELSE 0.0 END) AS expected_pnl
FROM given GROUP BY book_id, cap_fraction, liquidity_fraction
