"""Passages that occur more than once in a corpus, and their removal.

In suffix order, the nearest entries with a smaller text position give the
longest earlier match of every position: the longest-previous-factor array.  A
stretch of ``length`` bytes is a later copy if its value there is ``length`` or
more.

One suffix order over a corpus would move ``length`` bytes for each byte of
text, so hashes first find the places that need one.  Every stretch names one
of its own grams as its anchor (the smallest hash, the last of equals), which
depends on these bytes alone, so equal stretches have equal anchors at equal
offsets.  Anchors lie about ``length / 4`` bytes apart.  An anchor is sent out
with a hash of its surroundings, which hold all stretches it stands for:

* if no other anchor has the same gram, none of its stretches is repeated;
* if another has the same surroundings, all of them are;
* only where the gram is repeated in other surroundings, at the ends of a
  repeated passage, are stretches compared one by one, and of anchors with equal
  surroundings only the first takes part.

There the surroundings themselves travel, and one task gets all with the same
gram.  It puts their suffixes in order and compares their bytes (``later_copies``).

A gram with more than ``GROUP`` different surroundings would be too much for one
task.  Its stretches are matched by hashes, which any number of tasks can share.
``BLOCK`` neighbouring stretches first travel as one: a hash of the bytes they
share, and the few bytes on either side that tell them apart.  Blocks are then
judged like anchors: done if their shared bytes occur once, repeated if all
their bytes do, and taken apart only in between.

Hashes have 64 bits.  Long texts are read in pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.llm.bit_table import may_hold
from salesvault.plans.storage import stored

LENGTH = 400

# Bytes of a text that are hashed at a time.
PIECE = 1 << 20
# Neighbouring stretches that travel together.
BLOCK = 16
# Most surroundings of one gram whose suffixes are put in order by one task.
GROUP = 1000
# Texts whose results a task holds at a time: they are as long as the texts.
TEXTS = 500

_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base, of its inverse, and a random number for each byte value."""
    up, down = np.full(1 << 21, _BASE, np.uint64), np.full(1 << 21, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


class _Hashes:
    """Hashes of any stretch of a piece of text."""

    def __init__(self, piece: bytes):
        up, self.down, values = _powers()
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[np.frombuffer(piece, np.uint8)] * up[: len(piece)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def _gram(length: int) -> int:
    return max(length // 2, 1)


def anchors(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, gram hashes and hashes of surroundings of a text's anchors, piece by piece."""
    gram, last = _gram(length), -1
    width = length - gram + 1
    for first in range(0, len(data) - length + 1, PIECE):
        low = max(first - length, 0)
        stretches = min(PIECE, len(data) - length + 1 - first)
        hashes = _Hashes(data[low : first + stretches + 2 * length])
        at = first - low
        n = stretches + width - 1
        grams = hashes.of(slice(at, at + n), slice(at + gram, at + gram + n))
        smallest, size = (grams & ~_PLACE) | (_PLACE - np.arange(n, dtype=np.uint64)), 1
        while size * 2 <= width:
            smallest, size = np.minimum(smallest[:-size], smallest[size:]), size * 2
        if size < width:
            smallest = np.minimum(smallest[: size - width], smallest[width - size :])
        found = (_PLACE - (smallest & _PLACE)).astype(np.int64)
        found = found[np.diff(found, prepend=-1) > 0]
        found = found[found + first > last]
        if len(found):
            last = int(found[-1]) + first
            start = np.maximum(found + first - (length - gram), 0)
            end = np.minimum(found + first + length, len(data))
            around = hashes.of(start - low, end - low) ^ ((found + first - start) << 32 | end - start).astype(np.uint64)
            yield found + first, grams[found], around


def covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def anchor_surroundings(data: bytes, place: int, length: int) -> tuple[int, int, bytes]:
    """The first and last stretch of the text that hold the anchor at ``place``, and the bytes of all, filled up with zeros."""
    lead = length - _gram(length)
    start = place - lead
    held = bytes(max(-start, 0)) + data[max(start, 0) : place + length]
    return max(-start, 0), min(lead, len(data) - length - start), held.ljust(lead + length, b"\0")


def longest_previous_factors(common: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For suffixes in order, how many bytes each shares with one that has a smaller ``place``.

    ``common`` is what each suffix shares with the one before it in the order.
    Of all with a smaller place, the nearest before and after it share most.
    """

    def nearest_before(shared: np.ndarray, place: np.ndarray) -> np.ndarray:
        at, shared = np.arange(-1, len(place) - 1), shared.copy()
        shared[:1] = 0
        seeking = np.flatnonzero(shared)
        while len(seeking := seeking[(shared[seeking] > 0) & (place[at[seeking]] >= place[seeking])]):
            # What lies between an entry and where it points has no smaller place, so it can be skipped.
            over = at[seeking]
            shared[seeking] = np.minimum(shared[seeking], shared[over])
            at[seeking] = at[over]
        return shared

    after = nearest_before(np.roll(common[::-1], 1), place[::-1])[::-1]
    return np.maximum(nearest_before(common, place), after)


def later_copies(held: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which stretches (columns) of each anchor's surroundings (rows) also start in a row with a smaller ``place``.

    Without ``keep_first``, in any row with another ``place``.  Equal stretches
    stand in the same column, so each column has a suffix order of its own.  It
    follows from that of the column to its right by one stable sort.
    """
    found = np.zeros((len(held), held.shape[1] - length + 1), bool)
    order = np.arange(len(held))
    for column in range(held.shape[1] - 1, -1, -1):
        order = order[np.argsort(held[order, column], kind="stable")]
        if column >= found.shape[1]:
            continue
        rows = order[(first[order] <= column) & (column <= last[order])]
        stretches = held[rows, column : column + length]
        common = np.zeros(len(rows), np.int64)
        # A shorter match doesn't count.
        common[1:] = length * (stretches[1:] == stretches[:-1]).all(axis=1)
        if common.any():
            factors = longest_previous_factors(common, place[rows])
            if not keep_first:
                factors = np.maximum(factors, longest_previous_factors(common, -place[rows]))
            found[rows, column] = factors >= length
    return found


def _whole_groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Rows sorted ``by`` a column in frames that hold all rows of a value."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cut = int(held[by].searchsorted(held[by].iloc[-1])) if len(held) else 0
        if cut >= GROUP:
            yield held[:cut]
            held = held[cut:]
    if held is not None and len(held):
        yield held


def anchor_blocks(data: bytes, places: np.ndarray, length: int) -> Iterator[pd.DataFrame]:
    """Blocks of the stretches that hold the anchors at ``places``: ``place, core, sides, first, last``.

    ``core`` hashes the bytes that all stretches of a block share, ``sides``
    are the bytes before and after, and ``first`` to ``last`` are the
    stretches that lie within the text.
    """
    lead, places = length - _gram(length), np.sort(places)
    for low in range(0, len(data), PIECE):
        here = places[np.searchsorted(places, low) : np.searchsorted(places, low + PIECE)]
        if not len(here):
            continue
        start = max(low - length, 0)
        piece = data[start : low + PIECE + 2 * length]
        number = np.tile(np.arange(lead // BLOCK + 1), len(here))
        place = np.repeat(here, lead // BLOCK + 1) - lead + BLOCK * number
        first, last = np.maximum(-place, 0), np.minimum(BLOCK - 1, len(data) - length - place)
        number, place, first, last = (x[first <= last] for x in (number, place, first, last))
        core = _Hashes(piece).of(place + BLOCK - 1 - start, place + length - start) + number.astype(np.uint64)
        padded = np.frombuffer(bytes(BLOCK) + piece + bytes(BLOCK), np.uint8)
        side = (place - start + BLOCK)[:, None] + np.arange(BLOCK - 1)
        sides = np.concatenate([padded[side], padded[np.minimum(side + length, len(padded) - 1)]], axis=1)
        yield pd.DataFrame({"place": place, "core": core.view(np.int64), "sides": [s.tobytes() for s in sides], "first": first, "last": last})


def block_stretches(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of every stretch in ``blocks``."""
    up, _, values = _powers()
    sides = values[np.frombuffer(b"".join(blocks["sides"]), np.uint8).reshape(len(blocks), -1)] * up[1 : 2 * BLOCK - 1]
    none = np.zeros((len(blocks), 1), np.uint64)
    before = np.concatenate([np.cumsum(sides[:, BLOCK - 2 :: -1], axis=1, dtype=np.uint64)[:, ::-1], none], axis=1)
    after = np.concatenate([none, np.cumsum(sides[:, BLOCK - 1 :], axis=1, dtype=np.uint64)], axis=1)
    turn = np.arange(BLOCK)
    digest = (blocks["core"].to_numpy().view(np.uint64)[:, None] ^ before + after) * np.uint64(_BASE) + turn.astype(np.uint64)
    row, at = np.nonzero((turn >= blocks["first"].to_numpy()[:, None]) & (turn <= blocks["last"].to_numpy()[:, None]))
    return row, blocks["place"].to_numpy()[row] + at, digest[row, at].view(np.int64)


def _few_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of ``TEXTS`` rows at most."""
    for batch in batches:
        for first in range(0, len(batch), TEXTS):
            yield batch[first : first + TEXTS]


def _gathered(frames: Iterator[pd.DataFrame], size: int = 100_000) -> Iterator[pd.DataFrame]:
    """Small frames joined to frames of about ``size`` rows."""
    held, n = [], 0
    for frame in frames:
        held.append(frame)
        n += len(frame)
        if n >= size:
            yield pd.concat(held)
            held, n = [], 0
    if held:
        yield pd.concat(held)


def _judged(found: DataFrame, part: str, whole: str, order: list[str], keep_first: bool) -> DataFrame:
    """Rows of ``found`` whose ``part`` occurs again, with ``repeated`` and ``open``.

    ``repeated``: the ``whole`` around the part occurs again (with
    ``keep_first``, earlier).  ``open``: the part also occurs in another
    whole, so its stretches have to be compared; the first of equal wholes
    does that for all.

    Counts are written before they are joined: only then can adaptive
    execution split the rows of a part that occurs very often.
    """
    position = F.struct(*order)
    # Most parts occur once; their rows go before anything else is looked at.
    parts = found.groupBy(part).agg(F.count(F.lit(1)).alias("n"), (F.min(whole) != F.max(whole)).alias("mixed"))
    parts = stored(parts.where("n > 1").drop("n"), "parts_again")
    found = stored(found.join(parts, part), "found_again")
    alike = stored(found.groupBy(part, whole).agg(F.count(F.lit(1)).alias("n"), F.min(position).alias("first_of")), "alike")
    is_first = position == F.col("first_of")
    repeated = (F.col("n") > 1) & (~is_first if keep_first else F.lit(True))
    is_open = F.col("mixed") & ((F.col("n") == 1) | is_first)
    return found.join(alike, [part, whole]).where(repeated | is_open).withColumns({"repeated": repeated, "open": is_open})


def repeated_spans(rows: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``key, spans``: the repeated stretches of each row of ``id, key, text`` that has any.

    With ``keep_first``, a stretch's first occurrence (by id, key and place)
    is left out.
    """
    lead = length - _gram(length)
    order = ["id", "key", "place"] if keep_first else ["key", "place"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _few_texts(batches):
            found = [(np.full(len(place), row), place, grams, around) for row, text in enumerate(texts["text"])
                     for place, grams, around in anchors(text.encode("utf-8", "replace"), length)]
            if found:
                row, place, grams, around = (np.concatenate(part) for part in zip(*found))
                yield texts[["id", "key"]].iloc[row].assign(place=place, gram=grams.view(np.int64), around=around.view(np.int64))

    schema = "id long, key long, place long, gram long, around long"
    found = rows.where(F.octet_length("text") >= length).mapInPandas(find, schema)
    found = stored(found.select(*order, "gram", "around"), "anchors")
    judged = stored(_judged(found, "gram", "around", order, keep_first).select("key", "place", "gram", "repeated", "open"), "judged_anchors")
    wide = judged.where("open").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP)
    wide = stored(wide.select("gram"), "wide_groups")
    spans = (
        judged.where("repeated").select(*_span(F.greatest(F.col("place") - lead, F.lit(0)), F.col("place"), length))
        .unionByName(_spans_by_order(rows, judged.where("open").join(wide, "gram", "left_anti"), order, length, keep_first))
        .unionByName(_spans_by_hash(rows, judged.where("open").join(wide, "gram", "left_semi"), order, length, keep_first))
    )
    return spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _span(first: Column, last: Column, length: int) -> tuple[str, Column, Column]:
    return "key", first.cast("long").alias("start"), (last + length).cast("long").alias("end")


def _with_places(rows: DataFrame, anchors: DataFrame, *of_anchor: str) -> DataFrame:
    """The texts that hold ``anchors``, with an array ``places`` of them."""
    wanted = anchors.groupBy("key").agg(F.collect_set(F.struct(*of_anchor) if len(of_anchor) > 1 else F.col(*of_anchor)).alias("places"))
    return rows.where(may_hold(anchors, "key")("key")).join(wanted, "key")


def _spans_by_order(rows: DataFrame, anchors: DataFrame, order: list[str], length: int, keep_first: bool) -> DataFrame:
    """``key, start, end`` of repeated stretches around ``anchors``, from the suffix order of each gram's surroundings."""

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, key, text, places in zip(batch["id"], batch["key"], batch["text"], batch["places"]):
                data = text.encode("utf-8", "replace")
                cut = [(i, key, a["place"], a["gram"], *anchor_surroundings(data, a["place"], length)) for a in places]
                yield pd.DataFrame(cut, columns=["id", "key", "place", "gram", "first", "last", "held"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, "gram"):
            held = np.frombuffer(b"".join(group["held"]), np.uint8).reshape(len(group), -1)
            rank = group[order].fillna(-np.inf).groupby(order).ngroup().to_numpy()
            found = later_copies(held, group["first"].to_numpy(), group["last"].to_numpy(), rank, length, keep_first)
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, start = np.nonzero(edges == 1)
            end = np.nonzero(edges == -1)[1] - 1
            start, end = (group["place"].to_numpy()[row] - (length - _gram(length)) + at for at in (start, end))
            yield pd.DataFrame({"key": group["key"].to_numpy()[row], "start": start, "end": end + length})

    schema = "id long, key long, place long, gram long, first int, last int, held binary"
    held = _with_places(rows, anchors, "place", "gram").mapInPandas(lambda batches: _gathered(surroundings(batches), 5000), schema)
    # A stated number of partitions, as few bytes here mean much work.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return held.repartition(tasks, "gram").sortWithinPartitions("gram").mapInPandas(compare, "key long, start long, end long")


def _spans_by_hash(rows: DataFrame, anchors: DataFrame, order: list[str], length: int, keep_first: bool) -> DataFrame:
    """``key, start, end`` of repeated stretches around ``anchors``, however many share a gram."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, key, text, places in zip(batch["id"], batch["key"], batch["text"], batch["places"]):
                for frame in anchor_blocks(text.encode("utf-8", "replace"), np.asarray(places, np.int64), length):
                    yield frame.assign(id=i, key=key)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, place, digest = block_stretches(batch)
            yield batch[order[:-1]].iloc[row].assign(place=place, digest=digest)

    schema = "id long, key long, place long, core long, sides binary, first int, last int"
    blocks = _with_places(rows, anchors, "place").mapInPandas(lambda batches: _gathered(cut(batches)), schema).withColumn("bytes", F.xxhash64("core", "sides", "first", "last"))
    blocks = stored(blocks.select(*order, "core", "bytes", "sides", "first", "last"), "blocks")
    blocks = stored(_judged(blocks, "core", "bytes", order, keep_first).drop("n", "first_of", "mixed", "bytes"), "judged_blocks")
    ordered = blocks.where("open").mapInPandas(spread, ", ".join(f"{c} long" for c in [*order, "digest"]))
    ordered = stored(ordered, "stretches")
    tie = [F.count(F.lit(1)).alias("n"), *([F.min(F.struct(*order)).alias("first_of")] if keep_first else [])]
    matched = ordered.join(stored(ordered.groupBy("digest").agg(*tie).where("n > 1").drop("n"), "ties"), "digest")
    if keep_first:
        matched = matched.where(F.struct(*order) != F.col("first_of"))
    whole = blocks.where("repeated").select(*_span(F.col("place") + F.col("first"), F.col("place") + F.col("last"), length))
    return whole.unionByName(matched.select(*_span(F.col("place"), F.col("place"), length)))


def remove_repeated_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, keep_first: bool = True
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, spans, kept`` for every row of ``docs``.

    Removes every byte covered by a stretch of ``length`` bytes that also
    starts elsewhere, in the same text or another; with ``keep_first`` only if
    the other start comes earlier (by id and place).  Matches never cross
    texts, and stretches are judged on the texts as they came.  ``spans`` are
    the removed runs as byte offsets, ``kept`` the remaining bytes.  A null
    text counts as empty; repeated rows are copies of each other; ids may be
    null.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("key"), text.alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _few_texts(batches):
            out = []
            for text, spans in zip(texts["text"], texts["spans"]):
                data = text.encode("utf-8", "replace")
                gone = covered([(s["start"], min(s["end"], len(data))) for s in spans]) if spans is not None else []
                ends = [0, *(end for _, end in gone)]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in gone), len(data)]))
                out.append((len(data), len(data) - len(kept), len(gone), [{"start": a, "end": b} for a, b in gone], kept))
            frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "spans", "kept"])
            yield frame.assign(doc_id=texts["id"].array)[["doc_id", *frame.columns]]

    found = stored(repeated_spans(rows, length, keep_first), "repeated_spans")
    # Texts without repeated stretches needn't travel to the join.
    maybe = may_hold(found, "key")("key")
    joined = rows.where(maybe).join(found, "key", "left").select("id", "text", "spans")
    untouched = rows.where(~maybe).select("id", "text", F.lit(None).cast(found.schema["spans"].dataType).alias("spans"))
    return joined.unionByName(untouched).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<start: long, end: long>>, kept binary"
    )
