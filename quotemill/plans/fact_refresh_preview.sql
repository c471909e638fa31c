-- Per fact month, the groups a refresh from staging since 2013-01-01 would recompute, update and insert.
WITH groups AS (
  SELECT DISTINCT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume
  FROM staged_prices
  WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
), fact_keys AS (
  SELECT year_week, volume, Name, count(*) AS f FROM fact_prices
  WHERE year_week IS NOT NULL AND volume IS NOT NULL AND Name IS NOT NULL
  GROUP BY ALL
), outcome AS (
  SELECT coalesce(g.year_week, k.year_week) AS year_week,
         CASE WHEN g.year_week IS NOT NULL THEN 1 ELSE 0 END AS recomputed,
         CASE WHEN g.year_week IS NOT NULL THEN coalesce(k.f, 0) ELSE 0 END AS updated,
         CASE WHEN g.year_week IS NOT NULL AND k.f IS NULL THEN 1 ELSE 0 END AS inserted,
         CASE WHEN g.year_week IS NULL THEN k.f ELSE 0 END AS unchanged
  FROM groups g FULL OUTER JOIN fact_keys k
    ON g.year_week = k.year_week AND g.volume = k.volume AND g.Name = k.Name
  UNION ALL
  SELECT year_week, 0, 0, 0, 1 FROM fact_prices
  WHERE year_week IS NULL OR volume IS NULL OR Name IS NULL
)
SELECT CASE WHEN regexp_full_match(substr(year_week, 1, 6), '[0-9]{6}')
            THEN substr(year_week, 1, 4) || '-' || substr(year_week, 5, 2) END AS month,
       CAST(sum(recomputed) AS BIGINT) AS recomputed_groups, CAST(sum(updated) AS BIGINT) AS updated_fact_rows,
       CAST(sum(inserted) AS BIGINT) AS inserted_groups, CAST(sum(unchanged) AS BIGINT) AS unchanged_fact_rows
FROM outcome
GROUP BY 1
