-- Staging days where a ticker has rows under two or more volumes.
SELECT date, Name, list_sort(list(DISTINCT volume)) AS volumes, count(*) AS n_rows
FROM staged_prices
WHERE date IS NOT NULL AND volume IS NOT NULL AND Name IS NOT NULL
GROUP BY date, Name
HAVING count(DISTINCT volume) >= 2
