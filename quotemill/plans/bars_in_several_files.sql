-- Bars (date, volume, Name) delivered by two or more selected landing files.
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
)
SELECT t_date AS date, t_volume AS volume, t_name AS Name, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       list_sort(list(DISTINCT file_name)) AS files
FROM parsed
WHERE reason IS NULL AND t_date IS NOT NULL AND t_volume IS NOT NULL AND t_name IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT file_name) >= 2
