-- Per ticker: date range, rows, distinct days and stamped rows of staging.
SELECT Name, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       count(DISTINCT date) AS days, count(created_at) AS stamped
FROM staged_prices
GROUP BY Name
