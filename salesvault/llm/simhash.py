"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits; a bit is set when more than half of the text's
word shingles have it set in their hash.  Two texts link when their
fingerprints differ in at most ``max_distance`` bits, and linked texts form
groups.

Links are found by covering the space of fingerprints with anchor points.  The
64 bits are cut into three parts, each padded to the 23 bits of the binary
Golay code, whose 4096 code words are the anchors: every value lies within
three bits of exactly one anchor, its home.  Two fingerprints within
``max_distance`` bits are within a third of that in at least one part, so each
fingerprint is sent to every anchor within three bits plus that third, and an
anchor compares the fingerprints at home there with all that it received.  No
link is missed.

Equal fingerprints are merged before, so copies cost nothing.  An anchor with
many fingerprints is dealt out as pairs of blocks of bounded size, and a block
pair emits only as many links as it takes to connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, combinations, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.llm.words import word_runs
from salesvault.operators.components import connected_components
from salesvault.plans.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Lowest bit and width of the three parts of a fingerprint.
PARTS = ((0, 22), (22, 21), (43, 21))

# The binary Golay code: generator x^11+x^9+x^7+x^6+x^5+x+1, 23 bits, covering radius 3.
GOLAY_GENERATOR = 0b101011100011
GOLAY_BITS = 23
GOLAY_RADIUS = 3

# Fingerprints on either side of one comparison task.
BLOCK = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The fingerprint of one text; 0 for a text without words (or null)."""
    ones, total = np.zeros(64, np.int64), 0
    for words in word_runs((text or "").encode("utf-8", "replace").lower(), shingle_words):
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
        digests = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), np.uint64, len(shingles))
        for part in np.array_split(digests, len(digests) // 65536 + 1):
            ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(shingles)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fp``: the fingerprint of every row's whole text as a signed 64-bit number."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fp": values.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, "id long, fp long")


@cache
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of 23-bit values modulo the generator, by their low 12 and high 11 bits."""

    def remainder(value: int) -> int:
        for bit in range(GOLAY_BITS - 1, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY_GENERATOR << (bit - 11)
        return value

    return np.array([remainder(v) for v in range(1 << 12)]), np.array([remainder(v << 12) for v in range(1 << 11)])


@cache
def _offsets(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each remainder, the differences to the anchors within ``reach`` bits.

    Returns all differences ordered by remainder and weight, and for each
    remainder its first place and their number.
    """
    low, high = _syndromes()
    flips = np.array([sum(1 << b for b in bits) for w in range(reach + 1) for bits in combinations(range(GOLAY_BITS), w)])
    of = low[flips & 0xFFF] ^ high[flips >> 12]
    order = np.lexsort((np.bitwise_count(flips), of))
    counts = np.bincount(of, minlength=1 << 11)
    return flips[order], np.cumsum(counts) - counts, counts


def anchors(fps: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and whether the row is at home there, for every anchor that a fingerprint goes to."""
    flips, first, counts = _offsets(GOLAY_RADIUS + max_distance // len(PARTS))
    low, high = _syndromes()
    found = []
    for part, (shift, width) in enumerate(PARTS):
        values = (fps.view(np.uint64) >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)
        rest = low[values & 0xFFF] ^ high[values >> 12]
        row = np.repeat(np.arange(len(fps)), counts[rest])
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts[rest]) - counts[rest], counts[rest])
        flip = flips[first[rest][row] + place]
        found.append((row, part << GOLAY_BITS | values[row] ^ flip, np.bitwise_count(flip) <= GOLAY_RADIUS))
    return tuple(np.concatenate(x) for x in zip(*found))


def block_links(homes: np.ndarray, members: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links (home, member) that connect all homes and members within ``max_distance`` bits.

    A link between two members that earlier links already connect is left out,
    so there are never more links than homes and members.
    """
    group, a, b = np.arange(len(members)), [], []
    for i, home in enumerate(homes):
        near = np.flatnonzero(np.bitwise_count(members ^ home) <= max_distance)
        groups, at = np.unique(group[near], return_index=True)
        a += [i] * len(at)
        b += near[at].tolist()
        if len(groups) > 1:
            to = np.arange(len(members))
            to[groups] = groups[0]
            group = to[group]
    return a, b


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """``a, b``: links between the nodes of distinct fingerprints (``fp, node``), enough to connect every group."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, anchor, home = anchors(batch["fp"].to_numpy(), max_distance)
            yield pd.DataFrame({"anchor": anchor, "fp": batch["fp"].to_numpy()[row], "node": batch["node"].to_numpy()[row], "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come ordered by task; a task's rows can span batches."""
        held = pd.DataFrame()
        for batch in chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            task = rows[["anchor", "home_block", "member_block"]].to_numpy()
            starts = np.flatnonzero(np.any(task[1:] != task[:-1], axis=1)) + 1
            whole = len(rows) if batch is None else starts[-1] if len(starts) else 0
            held = rows.iloc[whole:]
            fp, node, at_home = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy(), rows["as_home"].to_numpy()
            links: list[np.ndarray] = []
            for first, last in pairwise([0, *starts[starts < whole], whole]):
                home, member = np.flatnonzero(at_home[first:last]) + first, np.flatnonzero(~at_home[first:last]) + first
                a, b = block_links(fp[home], fp[member], max_distance)
                links.append(np.stack([node[home[a]], node[member[b]]]) if a else np.empty((2, 0), np.int64))
            if links:
                a, b = np.concatenate(links, axis=1)
                yield pd.DataFrame({"a": a, "b": b})[a != b]

    placed = prints.select("fp", "node").mapInPandas(place, "anchor int, fp long, node long, home boolean")
    # At most 3 x 4096 rows, whatever the input.
    blocks = placed.groupBy("anchor").agg(
        F.ceil(F.count_if("home") / block).cast("int").alias("home_blocks"),
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("member_blocks"),
    ).where(F.col("home_blocks") > 0)
    dealt = placed.join(F.broadcast(blocks), "anchor")
    salt = F.xxhash64("fp")
    as_member = dealt.select(
        "anchor", "fp", "node", F.lit(False).alias("as_home"),
        F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("home_block"),
        F.pmod(salt, F.col("member_blocks")).cast("int").alias("member_block"),
    )
    as_home = dealt.where("home").select(
        "anchor", "fp", "node", F.lit(True).alias("as_home"),
        F.pmod(salt, F.col("home_blocks")).cast("int").alias("home_block"),
        F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("member_block"),
    )
    task = ["anchor", "home_block", "member_block"]
    ordered = as_member.unionByName(as_home).repartition(*task).sortWithinPartitions(*task)
    return ordered.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the texts that links connect,
    the row's own included.  Texts without words (and null texts) have
    fingerprint 0 and link like any other.  Repeated rows come back repeated;
    a row without id takes the component of its fingerprint.  Other columns of
    ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("node"))
    found = connected_components(fingerprint_links(distinct.where("node is not null"), max_distance))
    groups = distinct.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
