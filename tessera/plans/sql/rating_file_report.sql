-- Per rating file: lines, blank, header, valid and invalid lines, and CRLF use.
WITH l AS (
  SELECT file_path, line, regexp_replace(line, '\r$', '') AS s,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM rating_lines
), c AS (
  SELECT file_path, s = '' AS blank, lower(f[1]) IN ('userid', 'user') AS header,
         len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
           AND regexp_full_match(f[4], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5.0
           AND floor(TRY_CAST(f[3] AS DOUBLE) * 2) = TRY_CAST(f[3] AS DOUBLE) * 2 AS valid,
         suffix(line, chr(13)) AS cr
  FROM l
)
SELECT file_path, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE header) AS n_header, count(*) FILTER (WHERE coalesce(valid, false)) AS n_valid,
       count(*) - count(*) FILTER (WHERE blank) - count(*) FILTER (WHERE header)
         - count(*) FILTER (WHERE coalesce(valid, false)) AS n_invalid,
       bool_or(cr) AS crlf
FROM c GROUP BY file_path
