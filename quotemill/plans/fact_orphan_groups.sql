-- Fact rows whose (year_week, volume, Name) no longer exists in staging.
WITH groups AS (
  SELECT DISTINCT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume
  FROM staged_prices
  WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
)
SELECT f.* FROM fact_prices f
WHERE NOT EXISTS (SELECT 1 FROM groups g
                  WHERE g.year_week = f.year_week AND g.volume = f.volume AND g.Name = f.Name)
