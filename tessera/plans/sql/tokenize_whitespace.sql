-- Whitespace-separated words (runs of anything but space, tab, LF, CR, form feed) with positions.
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus_lines)
