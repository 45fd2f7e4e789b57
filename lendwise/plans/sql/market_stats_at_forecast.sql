-- What the feed had delivered when each forecast was made: every record is compared with every forecast of its ticker.
WITH forecasts AS (
  SELECT DISTINCT forecast_id, ticker, last_close, avg_daily_volume, produced_at FROM rate_forecasts
), records AS (
  SELECT DISTINCT * FROM bar_feed
), days AS (
  SELECT bar_date, min(received_at) AS seen FROM records GROUP BY bar_date
), known_days AS (
  SELECT produced_at, bar_date, row_number() OVER (PARTITION BY produced_at ORDER BY bar_date DESC) AS age
  FROM (SELECT DISTINCT produced_at FROM forecasts) JOIN days ON seen <= produced_at
  QUALIFY age <= 20
), known_bars AS (
  SELECT f.forecast_id, d.bar_date, d.age, r.volume,
         CASE WHEN isnan(r.close) OR r.close <= 0 THEN NULL ELSE r.close END AS close
  FROM forecasts f JOIN known_days d USING (produced_at)
  LEFT JOIN records r ON r.ticker = f.ticker AND r.bar_date = d.bar_date AND r.received_at <= f.produced_at
  QUALIFY row_number() OVER (PARTITION BY f.forecast_id, d.bar_date
                             ORDER BY r.revision DESC NULLS LAST, r.received_at DESC, r.record_id DESC) = 1
), known AS (
  SELECT forecast_id, max(bar_date) AS known_date, max(close) FILTER (age = 1) AS known_close,
         avg(volume) AS known_volume
  FROM known_bars GROUP BY forecast_id
)
SELECT f.forecast_id, f.ticker, known_date, known_close, known_volume,
       CASE WHEN isnan(last_close) THEN NULL ELSE last_close / nullif(known_close, 0) - 1 END AS close_gap,
       CASE WHEN isnan(avg_daily_volume) THEN NULL ELSE avg_daily_volume / nullif(known_volume, 0) - 1 END AS volume_gap
FROM forecasts f LEFT JOIN known USING (forecast_id)
