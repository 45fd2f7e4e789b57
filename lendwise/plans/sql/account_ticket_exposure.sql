-- Ticket cost against capital per account named on a ticket.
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
SELECT c.account_id, c.tickets, c.cost, a.account_id IS NOT NULL AS known, a.capital,
       CASE WHEN a.capital > 0 THEN c.cost / a.capital END AS cost_to_capital
FROM (SELECT account_id, count(*) AS tickets, sum(total_cost) AS cost FROM costed
      WHERE account_id IS NOT NULL GROUP BY account_id) c
LEFT JOIN portfolio_accounts a ON a.account_id = c.account_id
