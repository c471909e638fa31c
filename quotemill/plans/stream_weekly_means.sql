-- Weekly mean prices per (year_week, Name, volume) over all delivery batches.
WITH src AS (
  SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume,
         avg(CASE WHEN isnan(open) THEN NULL ELSE open END) AS media_open,
         avg(CASE WHEN isnan(close) THEN NULL ELSE close END) AS media_close,
         avg(CASE WHEN isnan(high) THEN NULL ELSE high END) AS media_high,
         avg(CASE WHEN isnan(low) THEN NULL ELSE low END) AS media_low
  FROM price_bars
  WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT * FROM src
