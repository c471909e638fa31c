-- The landing folder's entries, flagged when the price load selects them.
SELECT file_name, size_bytes, modified_at,
       regexp_matches(file_name, '.csv') AND NOT starts_with(file_name, '_')
         AND NOT starts_with(file_name, '.') AND size_bytes > 0 AS selected
FROM landing_files
WHERE folder = 'landing/prices/'
