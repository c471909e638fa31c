-- Delivery batch 1's seven bar columns, NaN prices as null.
WITH bars AS (
  SELECT date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, Name
  FROM price_bars WHERE batch_id = 1
)
SELECT * FROM bars
