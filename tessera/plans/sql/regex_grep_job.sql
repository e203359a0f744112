-- Every distinct match of dfs[a-z.]+ with its count, most frequent first.
SELECT count(*) AS n, matched
FROM (SELECT unnest(regexp_extract_all(line, 'dfs[a-z.]+')) AS matched FROM corpus_lines)
GROUP BY matched ORDER BY n DESC, matched
