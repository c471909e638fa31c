-- Staging after one upsert of every delivery batch, run time 2019-04-03 00:00:00; unchanged when a matching key repeats.
WITH bars AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars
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
)
SELECT * FROM merged WHERE NOT (SELECT failed FROM fail)
UNION ALL
SELECT * FROM staged_prices WHERE (SELECT failed FROM fail)
