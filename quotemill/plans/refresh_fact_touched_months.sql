-- Fact table after applying delivery batch 1 to staging and refreshing only the months it touched, run time 2019-04-03 00:00:00; unchanged when the batch repeats a matching key.
WITH bars AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 1
),
merged AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE TIMESTAMP '2019-04-03 00:00:00' END AS created_at
  FROM staged_prices t
  LEFT JOIN bars s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars s
  WHERE NOT EXISTS (SELECT 1 FROM staged_prices t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail AS (
  SELECT EXISTS (
    SELECT 1 FROM bars s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM staged_prices t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
touched AS (SELECT DISTINCT strftime(date, '%Y-%m') AS month FROM bars WHERE date IS NOT NULL),
src AS (
  SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume,
         avg(CASE WHEN isnan(open) THEN NULL ELSE open END) AS media_open,
         avg(CASE WHEN isnan(close) THEN NULL ELSE close END) AS media_close,
         avg(CASE WHEN isnan(high) THEN NULL ELSE high END) AS media_high,
         avg(CASE WHEN isnan(low) THEN NULL ELSE low END) AS media_low
  FROM merged
  WHERE date >= DATE '2013-01-01' AND strftime(date, '%Y-%m') IN (SELECT month FROM touched) AND Name IS NOT NULL AND volume IS NOT NULL
  GROUP BY 1, 2, 3
),
refreshed AS (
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
)
SELECT * FROM refreshed WHERE NOT (SELECT failed FROM fail)
UNION ALL
SELECT * FROM fact_prices WHERE (SELECT failed FROM fail)
