-- Tickers written in more than one way across staging, deliveries and the fact table.
WITH names AS (
  SELECT 'staged_prices' AS source, Name, count(*) AS rows FROM staged_prices WHERE Name IS NOT NULL GROUP BY Name
  UNION ALL
  SELECT 'price_bars', Name, count(*) FROM price_bars WHERE Name IS NOT NULL GROUP BY Name
  UNION ALL
  SELECT 'fact_prices', Name, count(*) FROM fact_prices WHERE Name IS NOT NULL GROUP BY Name
), canon AS (
  SELECT *, upper(trim(Name, ' ')) AS canonical FROM names
)
SELECT source, Name, canonical, rows FROM canon
WHERE canonical IN (SELECT canonical FROM canon GROUP BY canonical HAVING count(DISTINCT Name) >= 2)
