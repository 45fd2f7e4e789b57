-- Tickets, shares and cost per tidied ticker.
-- DuckDB SQL over the input tables registered as views.
WITH tickets AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id) AS rn FROM trade_tickets)
    WHERE rn = 1
),
sized AS (
    SELECT *, CASE WHEN entry IS NULL OR stop IS NULL THEN NULL ELSE greatest(entry - stop, 0.01) END AS d
    FROM tickets
),
metrics AS (
    SELECT *, capital * risk_pct / 100.0 / d AS position_size,
              (target - entry) / d AS risk_reward,
              coalesce(shares, CAST(trunc(capital * risk_pct / 100.0 / d) AS BIGINT)) AS shares_used
    FROM sized
),
costed AS (
    SELECT *, shares_used * entry + commission + shares_used * entry * slippage_pct / 100.0 AS total_cost
    FROM metrics
)
SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
       count(*) AS tickets, CAST(sum(shares_used) AS BIGINT) AS shares, sum(total_cost) AS cost,
       count(total_cost) AS priced
FROM costed GROUP BY 1
