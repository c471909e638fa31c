-- Per ticker and calendar month, staging rows that exactly repeat another row.
WITH sets AS (
  SELECT date, open, high, low, close, volume, Name, created_at, count(*) AS n
  FROM staged_prices
  GROUP BY ALL
  HAVING count(*) > 1
)
SELECT Name, strftime(date, '%Y-%m') AS month, CAST(sum(n - 1) AS BIGINT) AS copies, count(*) AS distinct_rows
FROM sets
GROUP BY 1, 2
