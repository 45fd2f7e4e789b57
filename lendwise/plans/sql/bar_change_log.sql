-- Clean bars now against those from records received up to seven days before the latest one.
-- DuckDB SQL over the input tables registered as views.
WITH winners AS (
    SELECT ticker, bar_date, volume, CASE WHEN isnan(close) OR close <= 0 THEN NULL ELSE close END AS close
    FROM bar_feed
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date
                               ORDER BY revision DESC, received_at DESC, record_id DESC) = 1
),
earlier AS (
    SELECT ticker, bar_date, volume, CASE WHEN isnan(close) OR close <= 0 THEN NULL ELSE close END AS close
    FROM bar_feed
    WHERE received_at <= (SELECT max(received_at) FROM bar_feed) - INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date
                               ORDER BY revision DESC, received_at DESC, record_id DESC) = 1
)
SELECT n.ticker, n.bar_date, CASE WHEN o.ticker IS NULL THEN 'inserted' ELSE 'changed' END AS change,
       o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM winners n LEFT JOIN earlier o ON o.ticker = n.ticker AND o.bar_date = n.bar_date
WHERE o.ticker IS NULL OR o.close IS DISTINCT FROM n.close OR o.volume IS DISTINCT FROM n.volume
