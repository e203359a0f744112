WITH fields AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM clean_rating_lines
),
likes AS (
    SELECT DISTINCT f[1] AS user_id, f[2] AS movie_id
    FROM fields
    WHERE regexp_full_match(f[3], '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') AND trim(f[3])::DOUBLE >= 4
),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
both_like AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_both
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 3
),
scored AS (
    SELECT p.movie_id, similar_id, n_both, n_both / (x.n + y.n - n_both)::DOUBLE AS similarity
    FROM both_like p JOIN fans x ON x.movie_id = p.movie_id JOIN fans y ON y.movie_id = similar_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank FROM scored
)
SELECT movie_id, rank::INT AS rank, similar_id, n_both, similarity FROM ranked WHERE rank <= 10
