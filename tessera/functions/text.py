"""Column expressions for splitting text: lines, words, tokens, sentences and hashtags.

Everything here is a built-in Spark expression (regular expressions and higher-order
array functions), so it runs inside whole-stage code generation with no Python worker.
Regular expressions use Java syntax; ``\\z`` is used for "end of string" because Java's
``$`` also matches before a final CR or LF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates words in text files: space, tab, LF, CR and form feed.
# Vertical tab and no-break space are deliberately not in the set (they stay inside words).
WHITESPACE_WORD_PATTERN = r"[^ \t\n\r\f]+"

# A word of prose: a maximal run of Unicode letters, digits and underscore.
WORD_RUN_PATTERN = r"[\p{L}\p{N}_]+"

# A sentence ends at LF, or at a run of whitespace right after '.', '!' or '?'.
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line) -> Column:
    """Drop one trailing carriage return (a CRLF file's line ending), nothing else."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def whitespace_words(text) -> Column:
    """ARRAY of maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_WORD_PATTERN), 0)


def space_tokens(line) -> Column:
    """Split at every single space, keeping leading and inner empty tokens and dropping
    trailing ones: ``'a  b '`` -> ``['a', '', 'b']``, ``''`` -> ``['']``, ``'   '`` -> ``[]``."""
    c = _col(line)
    trimmed = F.rtrim(c)
    return (F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def word_runs(text) -> Column:
    """ARRAY of maximal runs of Unicode letters, digits and underscore, case kept."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_RUN_PATTERN), 0)


def lower_word_runs(text) -> Column:
    """Word runs, each lower-cased after extraction."""
    return F.transform(word_runs(text), lambda w: F.lower(w))


def sentences(text) -> Column:
    """ARRAY of trimmed, non-empty sentences in text order.

    Boundaries are every LF and every whitespace run directly after '.', '!' or '?'.
    """
    marked = F.regexp_replace(_col(text), SENTENCE_BREAK_PATTERN, "\n")
    pieces = F.transform(F.split(marked, "\n", -1),
                         lambda p: F.regexp_replace(p, r"^\s+|\s+\z", ""))
    return F.filter(pieces, lambda p: p != F.lit(""))


def hashtag_tokens(text) -> Column:
    """ARRAY<STRUCT<pos INT, tag STRING>>: tokens starting with '#' after replacing each LF
    by a space and splitting at single spaces; pos counts every token, empty ones too."""
    tokens = F.split(F.translate(_col(text), "\n", " "), " ", -1)
    indexed = F.transform(tokens, lambda t, i: F.struct(i.alias("pos"), t.alias("tag")))
    return F.filter(indexed, lambda s: s["tag"].startswith("#"))


def hashtag_set(text) -> Column:
    """ARRAY of the distinct hashtags of a text, sorted in byte order."""
    tags = F.transform(hashtag_tokens(text), lambda s: s["tag"])
    return F.array_sort(F.array_distinct(tags))


def pairs_within(sorted_set) -> Column:
    """ARRAY<STRUCT<a, b>> of every two elements a < b of a sorted, distinct array; the
    pairs of one row only, so the work is bounded by that row's own size."""
    arr = _col(sorted_set)
    return F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
        lambda b: F.struct(x.alias("a"), b.alias("b")))))
