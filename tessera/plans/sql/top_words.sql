-- The 10 most frequent whitespace-separated words, ties by word.
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
      GROUP BY word)
ORDER BY n DESC, word LIMIT 10
