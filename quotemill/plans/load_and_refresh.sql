-- Fact table after loading every selected landing file into staging and refreshing from all of staging, run time 2019-04-03 00:00:00; unchanged when the load fails.
WITH sel AS (
  SELECT file_id, file_name FROM landing_files
  WHERE folder = 'landing/prices/' AND regexp_matches(file_name, '.csv') AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND size_bytes > 0
), hdr AS (
  SELECT file_id, string_split(regexp_replace(line, '\r$', ''), ',') AS cols FROM landing_lines WHERE line_no = 1
), data AS (
  SELECT s.file_id, s.file_name, l.line_no, l.line, string_split(regexp_replace(l.line, '\r$', ''), ',') AS fields, h.cols
  FROM landing_lines l JOIN sel s USING (file_id) JOIN hdr h USING (file_id)
  WHERE l.line_no > 1 AND regexp_replace(l.line, '\r$', '') <> ''
), raw AS (
  SELECT *,
    CASE WHEN coalesce(list_position(cols, 'date'), 0) > 0 THEN fields[list_position(cols, 'date')] END AS r_date,
    CASE WHEN coalesce(list_position(cols, 'open'), 0) > 0 THEN fields[list_position(cols, 'open')] END AS r_open,
    CASE WHEN coalesce(list_position(cols, 'high'), 0) > 0 THEN fields[list_position(cols, 'high')] END AS r_high,
    CASE WHEN coalesce(list_position(cols, 'low'), 0) > 0 THEN fields[list_position(cols, 'low')] END AS r_low,
    CASE WHEN coalesce(list_position(cols, 'close'), 0) > 0 THEN fields[list_position(cols, 'close')] END AS r_close,
    CASE WHEN coalesce(list_position(cols, 'volume'), 0) > 0 THEN fields[list_position(cols, 'volume')] END AS r_volume,
    CASE WHEN coalesce(list_position(cols, 'Name'), 0) > 0 THEN fields[list_position(cols, 'Name')] END AS r_name
  FROM data
), tok AS (
  SELECT *,
    CASE WHEN r_open IN ('', 'NaN', 'N/A') THEN NULL ELSE r_open END AS n_open,
    CASE WHEN r_high IN ('', 'NaN', 'N/A') THEN NULL ELSE r_high END AS n_high,
    CASE WHEN r_low IN ('', 'NaN', 'N/A') THEN NULL ELSE r_low END AS n_low,
    CASE WHEN r_close IN ('', 'NaN', 'N/A') THEN NULL ELSE r_close END AS n_close,
    CASE WHEN r_volume IN ('', 'NaN', 'N/A') THEN NULL ELSE r_volume END AS n_volume
  FROM raw
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r_date, '%Y-%m-%d') AS DATE) END AS t_date,
    CASE WHEN regexp_full_match(n_open, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(n_open AS DOUBLE) END AS t_open,
    CASE WHEN regexp_full_match(n_high, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(n_high AS DOUBLE) END AS t_high,
    CASE WHEN regexp_full_match(n_low, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(n_low AS DOUBLE) END AS t_low,
    CASE WHEN regexp_full_match(n_close, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(n_close AS DOUBLE) END AS t_close,
    CASE WHEN regexp_full_match(n_volume, '[+-]?[0-9]+') THEN TRY_CAST(n_volume AS BIGINT) END AS t_volume,
    CASE WHEN r_name IN ('', 'NaN', 'N/A') THEN NULL ELSE r_name END AS t_name
  FROM tok
), parsed AS (
  SELECT *,
    CASE WHEN len(fields) > len(cols) THEN 'too_many_fields'
         WHEN r_date IS NOT NULL AND r_date <> '' AND t_date IS NULL THEN 'bad_date'
         WHEN (n_open IS NOT NULL AND t_open IS NULL) OR (n_high IS NOT NULL AND t_high IS NULL)
           OR (n_low IS NOT NULL AND t_low IS NULL) OR (n_close IS NOT NULL AND t_close IS NULL)
           OR (n_volume IS NOT NULL AND t_volume IS NULL) THEN 'bad_number' END AS reason
  FROM typed
),
bars AS (
  SELECT t_date AS date, t_open AS open, t_high AS high, t_low AS low, t_close AS close, t_volume AS volume, t_name AS Name
  FROM parsed WHERE reason IS NULL
),
staging AS (
  SELECT t.date,
         CASE WHEN s.date IS NULL THEN t.open ELSE s.open END AS open,
         CASE WHEN s.date IS NULL THEN t.high ELSE s.high END AS high,
         CASE WHEN s.date IS NULL THEN t.low ELSE s.low END AS low,
         CASE WHEN s.date IS NULL THEN t.close ELSE s.close END AS close,
         t.volume, t.Name,
         CASE WHEN s.date IS NULL THEN t.created_at ELSE TIMESTAMP '2019-04-03 00:00:00' END AS created_at
  FROM staged_prices t
  LEFT JOIN bars s ON s.date = t.date AND s.volume = t.volume AND s.Name = t.Name
  UNION ALL
  SELECT s.date, s.open, s.high, s.low, s.close, s.volume, s.Name, CAST(NULL AS TIMESTAMP) AS created_at
  FROM bars s
  WHERE NOT EXISTS (SELECT 1 FROM staged_prices t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
),
fail AS (
  SELECT EXISTS (
    SELECT 1 FROM bars s
    WHERE s.date IS NOT NULL AND s.volume IS NOT NULL AND s.Name IS NOT NULL
      AND EXISTS (SELECT 1 FROM staged_prices t WHERE s.date = t.date AND s.volume = t.volume AND s.Name = t.Name)
    GROUP BY s.date, s.volume, s.Name HAVING count(*) > 1) AS failed
),
src AS (
  SELECT strftime(date, '%Y%m') || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week,
         Name, CAST(volume AS VARCHAR) AS volume,
         avg(CASE WHEN isnan(open) THEN NULL ELSE open END) AS media_open,
         avg(CASE WHEN isnan(close) THEN NULL ELSE close END) AS media_close,
         avg(CASE WHEN isnan(high) THEN NULL ELSE high END) AS media_high,
         avg(CASE WHEN isnan(low) THEN NULL ELSE low END) AS media_low
  FROM staging
  WHERE date >= DATE '2013-01-01' AND Name IS NOT NULL AND volume IS NOT NULL
  GROUP BY 1, 2, 3
),
refreshed AS (
SELECT f.year_week, f.Name, f.volume,
       CASE WHEN s.year_week IS NULL THEN f.media_open ELSE s.media_open END AS media_open,
       CASE WHEN s.year_week IS NULL THEN f.media_close ELSE s.media_close END AS media_close,
       CASE WHEN s.year_week IS NULL THEN f.media_high ELSE s.media_high END AS media_high,
       CASE WHEN s.year_week IS NULL THEN f.media_low ELSE s.media_low END AS media_low,
       CASE WHEN s.year_week IS NULL THEN f.created_at ELSE TIMESTAMP '2019-04-03 00:00:00' END AS created_at
FROM fact_prices f
LEFT JOIN src s ON s.year_week = f.year_week AND s.volume = f.volume AND s.Name = f.Name
UNION ALL
SELECT s.*, CAST(NULL AS TIMESTAMP) AS created_at
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM fact_prices f WHERE s.year_week = f.year_week AND s.volume = f.volume AND s.Name = f.Name)
)
SELECT * FROM refreshed WHERE NOT (SELECT failed FROM fail)
UNION ALL
SELECT * FROM fact_prices WHERE (SELECT failed FROM fail)
