-- Every listed rating file's non-empty lines, once per listing entry.
SELECT m.entry_id, r.file_path, r.line_no,
       string_split(regexp_replace(r.line, '\r$', ''), ',')[1] AS user_id,
       string_split(regexp_replace(r.line, '\r$', ''), ',')[2] AS movie_id,
       string_split(regexp_replace(r.line, '\r$', ''), ',')[3] AS rating_raw
FROM rating_manifests m JOIN rating_lines r ON r.file_path = m.path
WHERE m.path <> '' AND regexp_replace(r.line, '\r$', '') <> ''
