"""Quality rules that clean a text line by line before they judge it.

Each line is tested on its own: too many punctuation marks, short items
divided by bars as in a menu, or a stock phrase such as a licence notice.
Lines that fail are removed.  A document is rejected when it is short, when
most of its words lie in repeated three-word runs, or when cleaning removes
more than ``MAX_LOST`` of its text.

Everything is built from array functions within one row: no shuffle, no
Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5

SYMBOLS = r"[#*$%&|<>]"

# A line fails with this share of punctuation marks, if it has at least MIN_MARKS.
MAX_MARKS = 0.15
MIN_MARKS = 6

# Dividers between the items of a menu; a menu has at most MENU_WORDS words per divider.
DIVIDERS = r"[|»›•·]"
MENU_WORDS = 4

# Stock phrases that are not part of a text, in lines of up to BOILERPLATE_CHARS.
BOILERPLATE_CHARS = 200
BOILERPLATE = (
    r"(?i)(all rights reserved|released under the .{1,40} licen[sc]e|licensed under|terms (of use|and conditions)|"
    r"privacy policy|(accept|uses?) cookies|enable javascript|subscribe to our newsletter|click here to|copyright (\(c\)|©))"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def spaced(text: Column) -> Column:
    """``text`` with a space for every white-space character from \\x09 to \\x0D."""
    for char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def with_repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Adds the number of words that lie in three-word runs found twice or more.

    Each run becomes a pair of its hash and its place.  Sorting brings equal
    runs together, and their places tell how many words they cover.
    """
    both = lambda x, y: F.xxhash64(x, y)
    shifted = lambda array, by: F.slice(array, F.lit(1 + by), F.greatest(F.size(array) - by, F.lit(0)))
    hashed = docs.withColumn("_hashes", F.transform(words, lambda x: F.xxhash64(x)))
    # zip_with fills the shorter array with nulls: the last two words start no run.
    pairs = hashed.withColumn("_pairs", F.zip_with("_hashes", shifted("_hashes", 1), both))
    runs = F.slice(F.zip_with("_pairs", shifted("_hashes", 2), both), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    placed = pairs.withColumn("_runs", runs).withColumn(
        "_runs", F.sort_array(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.cast("long").alias("at"))))
    )
    found = placed.withColumn("_twice", F.array_compact(F.zip_with(
        "_runs", shifted("_runs", 1),
        lambda x, y: F.when(x["run"] == y["run"], F.struct(x["at"].alias("x"), y["at"].alias("y"))),
    )))
    starts = found.withColumn(
        "_starts", F.sort_array(F.array_union(F.transform("_twice", lambda t: t["x"]), F.transform("_twice", lambda t: t["y"])))
    )
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n"), (at + 3).alias("end")),
        lambda seen: seen["n"],
    )
    return starts.withColumn(name, covered).drop("_hashes", "_pairs", "_runs", "_twice", "_starts")


def line_fails(line: Column) -> Column:
    def judged(marks: Column) -> Column:
        dividers = F.regexp_count(marks, F.lit(DIVIDERS))
        words = F.size(F.array_remove(F.split(line, " "), ""))
        return ((F.length(marks) >= MIN_MARKS) & (F.length(marks) > MAX_MARKS * F.length(line))) | (
            (dividers > 0) & (words - dividers <= MENU_WORDS * dividers)
        )

    return let(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""), judged) | (
        (F.length(line) <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)
    )


def judge_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with their measures, ``cleaned`` text and verdict ``kept``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, cleaned, lost`` and ``kept``, replacing columns of these
    names.  A null or empty text has no words, fails and stays as it is.
    ``lost`` is the share of the text's characters that cleaning removed.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    has_word = lambda line: F.trim(spaced(line)) != ""
    chars = lambda text: F.length(F.replace(spaced(text), F.lit(" "), F.lit(""))).cast("long")
    lines = F.split(text, "\n")
    cut = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.array_remove(F.split(spaced(text), " "), "").alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        chars(text).alias("word_chars"),
        let(F.filter(lines, has_word), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n").alias("cleaned"),
    )
    measured = with_repeated_words(cut, "words", "n_repeat_words").withColumn("n_words", F.size("words").cast("long"))
    measured = measured.withColumn(
        "lost", F.when(F.length(text) > 0, 1 - F.length("cleaned") / F.length(text)).otherwise(0.0)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    added = {
        "n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": F.col("n_repeat_words"),
        "base_failed": failed,
        "cleaned": F.when(F.col("row")[text_col].isNotNull(), F.col("cleaned")),
        "lost": F.col("lost"),
        "kept": ~failed & (F.col("lost") <= MAX_LOST),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    # A filter on the result can't pass the generator, or it would repeat the work above for every word.
    return measured.select(F.inline(F.array(F.struct(*kept, *(c.alias(name) for name, c in added.items())))))
