"""Documents turned into fill-in-the-middle examples: a model sees both ends and writes the middle.

A text is cut at two random places between tokens, where a word is one token
and so is every other character.  The cuts are drawn as token ranks, but a text
has to be cut at characters.  An indexable skip list over the tokens leads from
one to the other: every link of every lane knows how many tokens and how many
characters it passes.  A search follows the sparsest lane while the tokens
passed stay within the rank, then goes down a lane, and ends exactly on the cut
with the characters added up on the way.

What happens to a document depends on its id and the seed alone, so a rerun or
a lost executor gives the same examples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Percent of texts left as they are, and of the others that start with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# One node in 2^LANE_BITS of a lane is also on the next, sparser one.
LANE_BITS = 4

# Characters that are looked at together.
PIECE = 1 << 20


def token_starts(text: str, piece: int = PIECE) -> np.ndarray:
    """Character offsets of the tokens ``[A-Za-z]+|[^A-Za-z]`` of ``text``."""
    found, in_word = [np.zeros(0, np.int64)], False
    for at in range(0, len(text), piece):
        codes = np.frombuffer(text[at : at + piece].encode("utf-32-le"), np.uint32)
        letter = (codes | 32) - np.uint32(ord("a")) < 26
        goes_on = letter & np.append(in_word, letter[:-1])
        found.append(np.flatnonzero(~goes_on) + at)
        in_word = letter[-1]
    return np.concatenate(found)


class TokenSkipList:
    """Leads from ranks of a text's tokens to character offsets.

    The densest lane has a link for every token.  A lane is three arrays: the
    tokens and the characters that each link passes, and for each node,
    the end included, its place on the next denser lane.
    """

    def __init__(self, text: str):
        starts = token_starts(text)
        self.n = len(starts)
        tokens, chars, down = np.ones(self.n, np.int64), np.diff(starts, append=len(text)), np.arange(self.n + 1)
        self.lanes = [(tokens, chars, down)]
        while len(tokens) >> LANE_BITS:
            # Multiplying scatters the places, so which nodes go up looks random; the first one always does.
            scattered = np.arange(len(tokens), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            up = np.flatnonzero(scattered >> np.uint64(64 - LANE_BITS) == 0)
            down = np.append(up, len(tokens))
            tokens, chars = np.add.reduceat(tokens, up), np.add.reduceat(chars, up)
            self.lanes.append((tokens, chars, down))

    def offset(self, rank: int) -> int:
        """How many characters come before the token of this rank (0 to ``n``)."""
        node = passed = offset = 0
        for tokens, chars, down in reversed(self.lanes):
            while node < len(tokens) and passed + tokens[node] <= rank:
                passed, offset, node = passed + tokens[node], offset + chars[node], node + 1
            node = down[node]
        return int(offset)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def cuts(text: pd.Series, draw1: pd.Series, draw2: pd.Series) -> pd.DataFrame:
    """Number of tokens, and the character offsets of the two cuts in order."""
    out = []
    for t, *draws in zip(text, draw1, draw2):
        tokens = TokenSkipList(t)
        out.append((tokens.n, *(tokens.offset(rank) for rank in sorted(draw % (tokens.n + 1) for draw in draws))))
    return pd.DataFrame(out, columns=["n", "first", "second"])


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
    plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts tokens.  ``form`` is "psm" (prefix, suffix, middle), "spm"
    (suffix first) or "plain"; the last for ``plain_percent`` of the texts,
    for empty and null ones, and for those that hold one of the marks
    themselves.  A plain ``output`` is the text, with null ``prefix_chars`` and
    ``middle_chars``.  Rows with equal ids draw the same ranks, and null ids
    draw as an empty id; other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), digest.alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = rows.select("doc_id", "text", form.alias("form"), cuts("text", draw(0), draw(1)).alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    is_cut = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(is_cut, first).alias("prefix_chars"),
        F.when(is_cut, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text")).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    def after(text: Column, mark: str) -> Column:
        return F.split(text, mark, 2)[1]

    def before(text: Column, mark: str) -> Column:
        return F.split(text, mark, 2)[0]

    prefix = F.when(form == "psm", before(after(output, PREFIX), SUFFIX)).otherwise(before(after(output, PREFIX), MIDDLE))
    suffix = F.when(form == "psm", before(after(output, SUFFIX), MIDDLE)).otherwise(before(after(output, SUFFIX), PREFIX))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, after(output, MIDDLE), suffix))
