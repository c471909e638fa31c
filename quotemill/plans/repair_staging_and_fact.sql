-- The fact table after staging lost its rows without a full key and with a repeated one: from 2013 on, one row per group.
WITH staged AS (
    SELECT date, volume, Name, created_at,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM staged_prices
    WHERE date >= DATE '2013-01-01' AND volume IS NOT NULL AND Name IS NOT NULL
),
repaired AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY date, volume, Name
        ORDER BY created_at DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
    ) = 1
),
means AS (
    SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week, Name,
           CAST(volume AS VARCHAR) AS volume,
           avg(open) AS media_open, avg(close) AS media_close, avg(high) AS media_high, avg(low) AS media_low
    FROM repaired
    GROUP BY ALL
),
known AS (SELECT DISTINCT year_week, volume, Name, true AS found FROM fact_prices)
SELECT year_week, Name, volume, media_open, media_close, media_high, media_low, created_at
FROM fact_prices
WHERE year_week < '2013'
UNION ALL
SELECT year_week, Name, volume, media_open, media_close, media_high, media_low,
       CASE WHEN found THEN TIMESTAMP '2019-04-03 00:00:00' END
FROM means LEFT JOIN known USING (year_week, Name, volume)
