-- Fact rows whose stored means differ from what staging since 2013-01-01 gives now.
WITH now AS (
  SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume,
         avg(open) AS n_open, avg(close) AS n_close, avg(high) AS n_high, avg(low) AS n_low
  FROM staged_prices
  WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
  GROUP BY 1, 2, 3
), cmp AS (
  SELECT f.year_week, f.Name, f.volume,
    list_filter([
      CASE WHEN (f.media_open IS NULL) <> (n.n_open IS NULL)
             OR abs(f.media_open - n.n_open) > 1e-9 * greatest(abs(f.media_open), abs(n.n_open)) THEN 'media_open' END,
      CASE WHEN (f.media_close IS NULL) <> (n.n_close IS NULL)
             OR abs(f.media_close - n.n_close) > 1e-9 * greatest(abs(f.media_close), abs(n.n_close)) THEN 'media_close' END,
      CASE WHEN (f.media_high IS NULL) <> (n.n_high IS NULL)
             OR abs(f.media_high - n.n_high) > 1e-9 * greatest(abs(f.media_high), abs(n.n_high)) THEN 'media_high' END,
      CASE WHEN (f.media_low IS NULL) <> (n.n_low IS NULL)
             OR abs(f.media_low - n.n_low) > 1e-9 * greatest(abs(f.media_low), abs(n.n_low)) THEN 'media_low' END
    ], lambda x: x IS NOT NULL) AS stale_columns
  FROM fact_prices f
  JOIN now n ON n.year_week = f.year_week AND n.volume = f.volume AND n.Name = f.Name
)
SELECT * FROM cmp WHERE len(stale_columns) > 0
