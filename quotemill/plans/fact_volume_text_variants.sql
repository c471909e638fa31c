-- Fact rows whose volume key is not canonical integer text, with the canonical text and its twin.
WITH odd AS (
  SELECT year_week, Name, volume,
         CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+(\.0*)?')
              THEN CAST(CAST(regexp_extract(volume, '^[+-]?[0-9]+') AS HUGEINT) AS VARCHAR) END AS canonical
  FROM fact_prices
  WHERE volume IS NOT NULL AND NOT regexp_full_match(volume, '-?(0|[1-9][0-9]*)')
)
SELECT o.year_week, o.Name, o.volume, o.canonical,
       o.canonical IS NOT NULL AND EXISTS (SELECT 1 FROM fact_prices f
              WHERE f.year_week = o.year_week AND f.Name = o.Name AND f.volume = o.canonical) AS has_twin
FROM odd o
