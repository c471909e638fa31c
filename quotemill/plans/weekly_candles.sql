-- Weekly open, high, low, close and volume per ticker: the highest-volume row stands for each day.
WITH prices AS (
    SELECT Name, date, volume,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM staged_prices
    WHERE date IS NOT NULL AND Name IS NOT NULL AND volume IS NOT NULL
),
days AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (
        PARTITION BY Name, date
        ORDER BY volume DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
    ) = 1
)
SELECT Name,
       CAST(isoyear(date) AS INTEGER) AS iso_year,
       CAST(week(date) AS INTEGER) AS iso_week,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high,
       min(low) AS low,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS days
FROM days
GROUP BY ALL
