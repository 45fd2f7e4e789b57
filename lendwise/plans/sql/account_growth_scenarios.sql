-- Capital compounded yearly at 5, 10 and 15 percent.
-- DuckDB SQL over the input tables registered as views.
WITH growth AS (SELECT unnest([5.0, 10.0, 15.0]) AS growth_pct)
SELECT a.account_id, CAST(g.growth_pct AS DOUBLE) AS growth_pct,
       a.capital * pow(1 + CAST(g.growth_pct AS DOUBLE) / 100.0, a.years) AS future_value
FROM portfolio_accounts a, growth g
