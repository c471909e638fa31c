-- Per ticker, staged bars that load unvalidated but look wrong.
SELECT Name, count(*) AS rows,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price,
       count(*) FILTER (WHERE volume = 0) AS zero_volume,
       count(*) FILTER (WHERE close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
                        AND (close < low OR close > high)) AS close_out_of_range,
       count(*) FILTER (WHERE high < low) AS high_below_low,
       count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend
FROM staged_prices
GROUP BY Name
