-- Winning bar records unusable for pricing, with every reason.
-- DuckDB SQL over the input tables registered as views.
WITH raw_winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                                     ORDER BY revision DESC, received_at DESC, record_id DESC) AS rn
        FROM bar_feed)
    WHERE rn = 1
)
SELECT * FROM (
    SELECT record_id, ticker, bar_date, revision,
           concat_ws(',',
               CASE WHEN close IS NULL OR isnan(close) THEN 'close_missing' END,
               CASE WHEN close <= 0 THEN 'close_not_positive' END,
               CASE WHEN volume IS NULL THEN 'volume_missing' END,
               CASE WHEN volume < 0 THEN 'volume_negative' END,
               CASE WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'range_missing' END) AS reason
    FROM raw_winners)
WHERE reason <> ''
