-- Runs of trading days a ticker misses: every day of its range without a row, joined where neighbours follow.
WITH held AS (
    SELECT DISTINCT Name, date FROM staged_prices
    WHERE Name IS NOT NULL AND date IS NOT NULL AND isodow(date) <= 5
),
calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM held)
),
spans AS (
    SELECT Name, min(date) AS first_day, max(date) AS last_day FROM held GROUP BY Name
),
missed AS (
    SELECT s.Name, c.date, c.number - row_number() OVER (PARTITION BY s.Name ORDER BY c.date) AS run
    FROM spans s
    JOIN calendar c ON c.date BETWEEN s.first_day AND s.last_day
    ANTI JOIN held h ON h.Name = s.Name AND h.date = c.date
)
SELECT Name, min(date) AS first_missing, max(date) AS last_missing, CAST(count(*) AS INTEGER) AS days
FROM missed
GROUP BY Name, run
