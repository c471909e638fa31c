-- Rows, tickers, day range and stamped rows per calendar month of staging.
SELECT strftime(date, '%Y-%m') AS month, count(*) AS rows, count(DISTINCT Name) AS tickers,
       min(date) AS first_date, max(date) AS last_date, count(created_at) AS stamped
FROM staged_prices
GROUP BY 1
