-- The ten other tickers whose weekly returns correlate most with each ticker's, over 52 common weeks or more.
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
),
weeks AS (
    SELECT Name, CAST(date_trunc('week', date) AS DATE) AS monday, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close
    FROM days
    GROUP BY ALL
),
returns AS (
    SELECT later.Name, later.monday, later.close / earlier.close - 1 AS value
    FROM weeks AS later JOIN weeks AS earlier ON later.Name = earlier.Name AND later.monday = earlier.monday + 7
    WHERE later.close > 0 AND earlier.close > 0
),
pairs AS (
    SELECT a.Name, b.Name AS partner, corr(a.value, b.value) AS correlation, CAST(count(*) AS INTEGER) AS weeks
    FROM returns AS a JOIN returns AS b ON a.monday = b.monday AND a.Name <> b.Name
    GROUP BY ALL
    HAVING count(*) >= 52 AND max(a.value) - min(a.value) > 1e-12 AND max(b.value) - min(b.value) > 1e-12
)
SELECT Name, CAST(row_number() OVER (PARTITION BY Name ORDER BY round(correlation, 9) DESC, partner) AS INTEGER) AS rank,
       partner, correlation, weeks
FROM pairs
QUALIFY rank <= 10
