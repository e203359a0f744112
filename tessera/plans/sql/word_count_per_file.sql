-- Word occurrences per file.
SELECT file_path, word, count(*) AS n
FROM (SELECT file_path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY file_path, word
