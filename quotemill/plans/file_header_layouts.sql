-- The header of each selected landing file against the standard layout.
WITH sel AS (
  SELECT file_id, file_name FROM landing_files
  WHERE folder = 'landing/prices/' AND regexp_matches(file_name, '.csv') AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND size_bytes > 0
), hdr AS (
  SELECT file_id, regexp_replace(line, '\r$', '') AS header FROM landing_lines WHERE line_no = 1
), cols AS (
  SELECT s.file_name, h.header, string_split(h.header, ',') AS columns
  FROM sel s LEFT JOIN hdr h USING (file_id)
)
SELECT file_name, header, columns,
       columns = ['date', 'open', 'high', 'low', 'close', 'volume', 'Name'] AS standard,
       list_sort(list_filter(['date', 'open', 'high', 'low', 'close', 'volume', 'Name'], lambda x: NOT list_contains(columns, x))) AS missing,
       list_sort(list_distinct(list_filter(columns, lambda x: NOT list_contains(['date', 'open', 'high', 'low', 'close', 'volume', 'Name'], x)))) AS extra
FROM cols
