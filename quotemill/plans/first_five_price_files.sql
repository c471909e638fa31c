-- The first five selected price files by binary file-name order.
SELECT file_name, CAST(row_number() OVER (ORDER BY file_name COLLATE "C") AS INTEGER) AS rank
FROM landing_files
WHERE folder = 'landing/prices/' AND regexp_matches(file_name, '.csv') AND NOT starts_with(file_name, '_')
  AND NOT starts_with(file_name, '.') AND size_bytes > 0
ORDER BY file_name COLLATE "C"
LIMIT 5
