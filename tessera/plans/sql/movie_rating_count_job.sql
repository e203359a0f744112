-- Non-empty rating lines per exact field 2; an empty or missing field is the null movie.
SELECT NULLIF(string_split(s, ',')[2], '') AS movie_id, count(*) AS n
FROM (SELECT regexp_replace(line, '\r$', '') AS s FROM rating_lines) WHERE s <> ''
GROUP BY 1
