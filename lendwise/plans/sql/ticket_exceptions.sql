-- Tickets with unusable or suspicious inputs, with every reason.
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
SELECT trade_id, reason FROM (
    SELECT t.trade_id, concat_ws(',',
        CASE WHEN t.capital IS NULL OR t.risk_pct IS NULL OR t.entry IS NULL OR t.stop IS NULL OR t.target IS NULL
                  OR t.commission IS NULL OR t.slippage_pct IS NULL THEN 'missing_input' END,
        CASE WHEN t.stop >= t.entry THEN 'stop_not_below_entry' END,
        CASE WHEN t.target < t.entry THEN 'target_below_entry' END,
        CASE WHEN t.capital <= 0 THEN 'capital_not_positive' END,
        CASE WHEN t.account_id IS NULL OR a.account_id IS NULL THEN 'unknown_account' END,
        CASE WHEN t.ticker <> upper(regexp_replace(t.ticker, '^\s+|\s+$', '', 'g')) THEN 'ticker_untidy' END) AS reason
    FROM tickets t LEFT JOIN portfolio_accounts a ON a.account_id = t.account_id)
WHERE reason <> ''
