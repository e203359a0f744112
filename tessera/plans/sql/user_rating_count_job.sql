-- Non-empty rating lines per exact field 1; an empty field is the null user.
SELECT NULLIF(string_split(s, ',')[1], '') AS user_id, count(*) AS n
FROM (SELECT regexp_replace(line, '\r$', '') AS s FROM rating_lines) WHERE s <> ''
GROUP BY 1
