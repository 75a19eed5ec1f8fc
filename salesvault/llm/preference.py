"""Training examples from pairs of conversations, one preferred over the other.

Both conversations of a pair usually start with the same turns.  The longest
common run of first turns becomes the prompt, rendered once; what follows in
either conversation becomes its completion.  Only the assistant's words in a
completion are trained on, which ``train_from`` and ``train_to`` mark.

The result has one row per rendered turn, so that no conversation has to fit
in one task; joined in order of ``turn`` and ``tie``, the rows of a part give
its text.
Texts are compared by their hashes, and move once at most.  Turn marks inside a
role or text get a space, so that nobody can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _unmarked(text: str) -> Column:
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
    return text


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``pair_id, part, turn, tie, role, rendered, train_from, train_to`` for every turn.

    ``turns`` has ``pair_id, side`` ("chosen" or "rejected"), ``turn, role``
    and ``text``; other columns are ignored, and rows of any other side are
    left out.  ``part`` is "prompt", "chosen" or "rejected".  A pair with
    equal conversations is all prompt; a pair with only one side has no
    prompt.  ``train_from`` and ``train_to`` are character offsets in
    ``rendered``, both 0 where nothing is trained.  Null roles and texts render
    as empty.  ``tie`` is a hash of role and text that orders turns with equal or
    null numbers, the same on both sides; a turn repeated on both sides is
    still common.
    """
    rows = turns.where(F.col("side").isin("chosen", "rejected")).select(
        "pair_id", "side", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # A turn number is common when both sides hold the same rows under it, as often.
    on_side = lambda side: F.count_if(F.col("side") == side)
    said = F.xxhash64("text").alias("said")
    unlike = rows.groupBy("pair_id", "turn", "role", said).agg((on_side("chosen") - on_side("rejected")).alias("more")).where("more != 0")
    # Null turn numbers come first, as in the order of turns.
    first = unlike.groupBy(F.col("pair_id").alias("pair")).agg(F.min(F.struct(F.col("turn"))).alias("fork"))
    head = F.concat(F.lit(TURN_START), _unmarked("role"), F.lit("\n"))
    body = F.concat(_unmarked("text"), F.lit(TURN_END))
    common = F.col("fork").isNull() | (F.struct("turn") < F.col("fork"))
    parts = (
        rows.join(first, F.col("pair_id").eqNullSafe(F.col("pair")), "left")
        .where(~common | (F.col("side") == "chosen"))
        .withColumn("part", F.when(common, "prompt").otherwise(F.col("side")))
    )
    trained = (F.col("part") != "prompt") & (F.col("role") == trained_role)
    return parts.select(
        "pair_id", "part", "turn", F.xxhash64("role", "text").alias("tie"), "role",
        F.concat(head, body, F.lit("\n")).alias("rendered"),
        F.when(trained, F.length(head)).otherwise(0).alias("train_from"),
        F.when(trained, F.length(head) + F.length(body)).otherwise(0).alias("train_to"),
    )
