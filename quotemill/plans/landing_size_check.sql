-- Listed size of each landing file against the bytes of its lines.
SELECT f.file_name, f.size_bytes, count(l.file_id) AS lines,
       coalesce(sum(octet_length(encode(l.line)) + 1), 0) AS line_bytes,
       coalesce(sum(octet_length(encode(l.line)) + 1), 0) = f.size_bytes AS matches
FROM landing_files f LEFT JOIN landing_lines l USING (file_id)
GROUP BY f.file_id, f.file_name, f.size_bytes
