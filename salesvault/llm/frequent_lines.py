"""Lines that many documents share, such as menus, notices and signatures, and their removal.

Lines are exploded and compared by key: the line without white space at its
ends and with A-Z in lower case.  Each document brings a key once, so counting
documents is one aggregate over key hashes, which holds a line of any frequency
in a few partial counts.  The frequent keys are written and joined back to the
lines; adaptive execution broadcasts them while they are small and splits a hot
key's lines otherwise.  Only the places of dropped lines travel back to the
documents, where the other lines are put together again in their order.

Keys are compared by 128 bits of hash, which leaves no practical chance of a
false match.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.llm.line_quality import let
from salesvault.plans.storage import stored

WHITE_SPACE = " \t\n\v\f\r"


def line_keys(text: Column) -> Column:
    """The key of every line of ``text``, in order."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: str) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")


def drop_frequent_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``docs``.

    Lines whose key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` rows are dropped from every document, however often
    they occur in it; the others, joined by line breaks, are ``kept``.  A null
    or empty text is one empty line, and a text that loses all its lines
    becomes empty.  Repeated rows count as documents of their own.  Ids may be
    null or repeated, and other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    long_enough = F.char_length("key") >= min_chars

    keys = rows.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key")).where(long_enough)
    counts = keys.groupBy(*_hashes("key")).agg(F.count(F.lit(1)).alias("documents"))
    frequent = stored(counts.where(F.col("documents") >= min_documents).select("h1", "h2"), "frequent_lines")

    of = (F.xxhash64("doc_id").alias("of_id"), F.xxhash64("text").alias("of_text"))
    lines = rows.select(*of, F.posexplode(line_keys(F.col("text"))).alias("at", "key")).where(long_enough)
    found = lines.select("of_id", "of_text", "at", *_hashes("key")).join(frequent, ["h1", "h2"], "left_semi")
    dropped = stored(found.groupBy("of_id", "of_text").agg(F.collect_set("at").alias("dropped")), "dropped_lines")

    joined = rows.select("*", *of).join(dropped, ["of_id", "of_text"], "left")
    lines = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    rest = let(lines, lambda lines: F.array_join(F.transform(places, lambda at: lines[at]), "\n"))
    return joined.select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("kept"),
    )
