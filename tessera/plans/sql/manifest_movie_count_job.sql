-- Rating lines per movie over the listed files, each file as often as listed.
SELECT NULLIF(string_split(regexp_replace(r.line, '\r$', ''), ',')[2], '') AS movie_id, count(*) AS n
FROM rating_manifests m JOIN rating_lines r ON r.file_path = m.path
WHERE m.path <> '' AND regexp_replace(r.line, '\r$', '') <> ''
GROUP BY 1
