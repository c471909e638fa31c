-- Staging after applying delivery batches 1 to 13 in order, each stamped with its latest arrival; a failing batch stops the run.
WITH state0 AS (SELECT * FROM staged_prices),
stop0 AS (SELECT false AS stopped),
bars1 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 1
),
merged1 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 1) END AS created_at
  FROM state0 t
  LEFT JOIN bars1 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars1 s
  WHERE NOT EXISTS (SELECT 1 FROM state0 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail1 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars1 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state0 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop1 AS (SELECT (SELECT stopped FROM stop0) OR (SELECT failed FROM fail1) AS stopped),
state1 AS (
  SELECT * FROM merged1 WHERE NOT (SELECT stopped FROM stop1)
  UNION ALL
  SELECT * FROM state0 WHERE (SELECT stopped FROM stop1)
),
bars2 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 2
),
merged2 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 2) END AS created_at
  FROM state1 t
  LEFT JOIN bars2 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars2 s
  WHERE NOT EXISTS (SELECT 1 FROM state1 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail2 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars2 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state1 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop2 AS (SELECT (SELECT stopped FROM stop1) OR (SELECT failed FROM fail2) AS stopped),
state2 AS (
  SELECT * FROM merged2 WHERE NOT (SELECT stopped FROM stop2)
  UNION ALL
  SELECT * FROM state1 WHERE (SELECT stopped FROM stop2)
),
bars3 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 3
),
merged3 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 3) END AS created_at
  FROM state2 t
  LEFT JOIN bars3 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars3 s
  WHERE NOT EXISTS (SELECT 1 FROM state2 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail3 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars3 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state2 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop3 AS (SELECT (SELECT stopped FROM stop2) OR (SELECT failed FROM fail3) AS stopped),
state3 AS (
  SELECT * FROM merged3 WHERE NOT (SELECT stopped FROM stop3)
  UNION ALL
  SELECT * FROM state2 WHERE (SELECT stopped FROM stop3)
),
bars4 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 4
),
merged4 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 4) END AS created_at
  FROM state3 t
  LEFT JOIN bars4 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars4 s
  WHERE NOT EXISTS (SELECT 1 FROM state3 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail4 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars4 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state3 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop4 AS (SELECT (SELECT stopped FROM stop3) OR (SELECT failed FROM fail4) AS stopped),
state4 AS (
  SELECT * FROM merged4 WHERE NOT (SELECT stopped FROM stop4)
  UNION ALL
  SELECT * FROM state3 WHERE (SELECT stopped FROM stop4)
),
bars5 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 5
),
merged5 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 5) END AS created_at
  FROM state4 t
  LEFT JOIN bars5 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars5 s
  WHERE NOT EXISTS (SELECT 1 FROM state4 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail5 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars5 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state4 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop5 AS (SELECT (SELECT stopped FROM stop4) OR (SELECT failed FROM fail5) AS stopped),
state5 AS (
  SELECT * FROM merged5 WHERE NOT (SELECT stopped FROM stop5)
  UNION ALL
  SELECT * FROM state4 WHERE (SELECT stopped FROM stop5)
),
bars6 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 6
),
merged6 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 6) END AS created_at
  FROM state5 t
  LEFT JOIN bars6 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars6 s
  WHERE NOT EXISTS (SELECT 1 FROM state5 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail6 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars6 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state5 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop6 AS (SELECT (SELECT stopped FROM stop5) OR (SELECT failed FROM fail6) AS stopped),
state6 AS (
  SELECT * FROM merged6 WHERE NOT (SELECT stopped FROM stop6)
  UNION ALL
  SELECT * FROM state5 WHERE (SELECT stopped FROM stop6)
),
bars7 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 7
),
merged7 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 7) END AS created_at
  FROM state6 t
  LEFT JOIN bars7 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars7 s
  WHERE NOT EXISTS (SELECT 1 FROM state6 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail7 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars7 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state6 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop7 AS (SELECT (SELECT stopped FROM stop6) OR (SELECT failed FROM fail7) AS stopped),
state7 AS (
  SELECT * FROM merged7 WHERE NOT (SELECT stopped FROM stop7)
  UNION ALL
  SELECT * FROM state6 WHERE (SELECT stopped FROM stop7)
),
bars8 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 8
),
merged8 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 8) END AS created_at
  FROM state7 t
  LEFT JOIN bars8 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars8 s
  WHERE NOT EXISTS (SELECT 1 FROM state7 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail8 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars8 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state7 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop8 AS (SELECT (SELECT stopped FROM stop7) OR (SELECT failed FROM fail8) AS stopped),
state8 AS (
  SELECT * FROM merged8 WHERE NOT (SELECT stopped FROM stop8)
  UNION ALL
  SELECT * FROM state7 WHERE (SELECT stopped FROM stop8)
),
bars9 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 9
),
merged9 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 9) END AS created_at
  FROM state8 t
  LEFT JOIN bars9 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars9 s
  WHERE NOT EXISTS (SELECT 1 FROM state8 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail9 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars9 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state8 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop9 AS (SELECT (SELECT stopped FROM stop8) OR (SELECT failed FROM fail9) AS stopped),
state9 AS (
  SELECT * FROM merged9 WHERE NOT (SELECT stopped FROM stop9)
  UNION ALL
  SELECT * FROM state8 WHERE (SELECT stopped FROM stop9)
),
bars10 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 10
),
merged10 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 10) END AS created_at
  FROM state9 t
  LEFT JOIN bars10 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars10 s
  WHERE NOT EXISTS (SELECT 1 FROM state9 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail10 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars10 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state9 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop10 AS (SELECT (SELECT stopped FROM stop9) OR (SELECT failed FROM fail10) AS stopped),
state10 AS (
  SELECT * FROM merged10 WHERE NOT (SELECT stopped FROM stop10)
  UNION ALL
  SELECT * FROM state9 WHERE (SELECT stopped FROM stop10)
),
bars11 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 11
),
merged11 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 11) END AS created_at
  FROM state10 t
  LEFT JOIN bars11 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars11 s
  WHERE NOT EXISTS (SELECT 1 FROM state10 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail11 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars11 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state10 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop11 AS (SELECT (SELECT stopped FROM stop10) OR (SELECT failed FROM fail11) AS stopped),
state11 AS (
  SELECT * FROM merged11 WHERE NOT (SELECT stopped FROM stop11)
  UNION ALL
  SELECT * FROM state10 WHERE (SELECT stopped FROM stop11)
),
bars12 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 12
),
merged12 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 12) END AS created_at
  FROM state11 t
  LEFT JOIN bars12 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars12 s
  WHERE NOT EXISTS (SELECT 1 FROM state11 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail12 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars12 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state11 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop12 AS (SELECT (SELECT stopped FROM stop11) OR (SELECT failed FROM fail12) AS stopped),
state12 AS (
  SELECT * FROM merged12 WHERE NOT (SELECT stopped FROM stop12)
  UNION ALL
  SELECT * FROM state11 WHERE (SELECT stopped FROM stop12)
),
bars13 AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 13
),
merged13 AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE (SELECT max(received_at) FROM price_bars WHERE batch_id = 13) END AS created_at
  FROM state12 t
  LEFT JOIN bars13 s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars13 s
  WHERE NOT EXISTS (SELECT 1 FROM state12 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail13 AS (
  SELECT EXISTS (
    SELECT 1 FROM bars13 s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM state12 t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
stop13 AS (SELECT (SELECT stopped FROM stop12) OR (SELECT failed FROM fail13) AS stopped),
state13 AS (
  SELECT * FROM merged13 WHERE NOT (SELECT stopped FROM stop13)
  UNION ALL
  SELECT * FROM state12 WHERE (SELECT stopped FROM stop13)
)
SELECT * FROM state13
