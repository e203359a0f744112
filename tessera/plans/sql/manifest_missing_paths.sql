-- Manifest entries naming no existing file, with the file they most likely meant.
WITH files AS (SELECT DISTINCT file_path FROM rating_lines)
SELECT m.entry_id, m.manifest, m.line_no, m.path,
       CASE WHEN m.path = '' THEN 'empty' ELSE 'missing' END AS reason,
       f2.file_path AS near
FROM rating_manifests m
LEFT JOIN files f ON f.file_path = m.path
LEFT JOIN files f2 ON f2.file_path = regexp_replace(regexp_replace(m.path, '[\s\r]+$', ''), '/+', '/', 'g')
WHERE f.file_path IS NULL
