-- Calendar labels of every distinct date of staging and the delivery batches.
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(week(date) AS INTEGER) AS iso_week,
       strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week
FROM (SELECT date FROM staged_prices UNION SELECT date FROM price_bars) d
WHERE date IS NOT NULL
