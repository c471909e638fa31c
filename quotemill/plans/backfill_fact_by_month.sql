-- Fact table after a month-by-month backfill from staging since 2013-01-01, run time 2019-04-03 00:00:00.
WITH src AS (
  SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume,
         avg(CASE WHEN isnan(open) THEN NULL ELSE open END) AS media_open,
         avg(CASE WHEN isnan(close) THEN NULL ELSE close END) AS media_close,
         avg(CASE WHEN isnan(high) THEN NULL ELSE high END) AS media_high,
         avg(CASE WHEN isnan(low) THEN NULL ELSE low END) AS media_low
  FROM staged_prices
  WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT f.year_week, f.Name, f.volume,
       CASE WHEN s.year_week IS NULL THEN f.media_open ELSE s.media_open END AS media_open,
       CASE WHEN s.year_week IS NULL THEN f.media_close ELSE s.media_close END AS media_close,
       CASE WHEN s.year_week IS NULL THEN f.media_high ELSE s.media_high END AS media_high,
       CASE WHEN s.year_week IS NULL THEN f.media_low ELSE s.media_low END AS media_low,
       CASE WHEN s.year_week IS NULL THEN f.created_at ELSE TIMESTAMP '2019-04-03 00:00:00' END AS created_at
FROM fact_prices f
LEFT JOIN src s ON s.year_week = f.year_week AND s.volume = f.volume AND s.Name = f.Name
UNION ALL
SELECT s.*, CAST(NULL AS TIMESTAMP) AS created_at
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM fact_prices f WHERE s.year_week = f.year_week AND s.volume = f.volume AND s.Name = f.Name)
