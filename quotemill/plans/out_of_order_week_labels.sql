-- Dates whose calendar year differs from their ISO year.
SELECT date, strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week, count(*) AS rows
FROM staged_prices
WHERE date >= DATE '2013-01-01' AND year(date) <> isoyear(date)
GROUP BY date
