-- True weekly mean prices per (year_week, Name) of staging since 2013-01-01.
SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
       Name,
       avg(open) AS media_open, avg(close) AS media_close, avg(high) AS media_high, avg(low) AS media_low,
       count(*) AS n_rows
FROM staged_prices
WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL
GROUP BY 1, 2
