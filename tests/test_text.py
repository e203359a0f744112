from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import text as T


def arrays(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_space_tokens_keep_inner_and_leading_empties(spark):
    got = arrays(spark, ["a  b ", " a", "", "   ", "a\tb"], T.space_tokens)
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"]]


def test_whitespace_words_keep_vertical_tab_and_nbsp(spark):
    got = arrays(spark, ["a  b\ta A, ", "x\u000by z w\fq\r"], T.whitespace_words)
    assert got == [["a", "b", "a", "A,"], ["x\u000by", "z w", "q"]]


def test_sentences_split_after_end_marks_and_lines(spark):
    got = arrays(spark, ["A.B", "Wait... Go", "One. Two!  Three?\n\nFour", "  ", ""], T.sentences)
    assert got == [["A.B"], ["Wait...", "Go"], ["One.", "Two!", "Three?", "Four"], [], []]


def test_hashtags_exact_text_with_positions(spark):
    df = spark.createDataFrame([("#a #A\n#a, x#b # #a",)], "s string")
    got = df.select(F.inline(T.hashtag_tokens(F.col("s")))).collect()
    assert [(r.pos, r.tag) for r in got] == [(0, "#a"), (1, "#A"), (2, "#a,"), (4, "#"), (5, "#a")]


def test_word_runs_are_unicode_letters_digits_underscore(spark):
    got = arrays(spark, ["#Breaking, naïve_1 中文 \U0001F525 don't"], T.word_runs)
    assert got == [["Breaking", "naïve_1", "中文", "don", "t"]]
