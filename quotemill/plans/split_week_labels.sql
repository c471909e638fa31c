-- Ticker ISO weeks whose rows carry two or more year_week labels.
SELECT Name, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       list_sort(list(DISTINCT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0'))) AS labels
FROM staged_prices
WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT strftime(date, '%Y%m')) >= 2
