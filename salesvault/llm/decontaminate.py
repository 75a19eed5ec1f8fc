"""Documents that contain test items of a benchmark.

A test item counts as leaked when a document holds at least ``threshold`` of
the item's distinct word shingles, however long the document is.

Candidates come from containment search with MinHash signatures.  An item's
signature is its shingles with the smallest hashes.  Items are partitioned by
size, in powers of two, and the signature grows with the partition: it is one
shingle longer than the number an item of that size may lack, so a document
that contains the item always holds at least one of its signature's shingles.
Each candidate is then verified by counting the item's shingles in the
document, compared as text.

Documents are read once and never shuffled: two bit tables of fixed size (one
for signatures, one for all item shingles) tell which documents are candidates
and which of their shingles to send on.  The tables don't grow with the
benchmark; a larger benchmark only lets more shingles through to the join,
which decides.

An item with fewer words than a shingle is a single run, and is looked for among
the documents' runs of its own length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.llm.bit_table import TABLE_BITS, bit_table, marked
from salesvault.llm.words import word_runs
from salesvault.plans.storage import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Fewer words than this occur in ordinary prose by chance, and count only as a whole document.
LEAST_WORDS = 3

# Lower-case ASCII letters; ASCII punctuation and control characters become spaces.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _folded(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_FOLD)


def _slots(words: list[bytes], n: int) -> np.ndarray:
    """A place in the bit tables for each run of ``n`` words (or for all words, if fewer)."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = min(n, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ codes[i : len(codes) - n + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def signature_size(n_shingles: int, threshold: float = THRESHOLD) -> int:
    """Signature length of the size partition that an item of ``n_shingles`` belongs to."""
    largest = (1 << n_shingles.bit_length()) - 1
    return largest - math.ceil(threshold * largest - 1e-9) + 1


def item_shingles(items: DataFrame, id_col: str, text_col: str, n: int, threshold: float) -> DataFrame:
    """One row per distinct shingle of each item: ``item_key, item_id, shingle, slot, size, signed``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, item, text in zip(batch["item_key"], batch["item_id"], batch["text"]):
                places: dict[str, int] = {}
                for words in word_runs(_folded(text), n):
                    slots = _slots(words, n)
                    places |= {b" ".join(words[i : i + n]).decode("utf-8", "replace"): int(s) for i, s in enumerate(slots)}
                if not places:
                    continue
                by_hash = sorted(places, key=lambda s: (crc32(s.encode()), s))
                signed = signature_size(len(places), threshold)
                yield pd.DataFrame({
                    "item_key": key, "item_id": item, "shingle": by_hash, "slot": [places[s] for s in by_hash],
                    "size": len(places), "signed": [i < signed for i in range(len(by_hash))],
                })

    rows = items.select(
        F.xxhash64(id_col, text_col).alias("item_key"), F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text")
    ).distinct()
    return rows.mapInPandas(cut, "item_key long, item_id string, shingle string, slot long, size long, signed boolean")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``doc_key, doc_id, item_id, n_shingles, n_found, containment`` for each leaked item.

    Words are compared in lower case without punctuation.  An item of fewer
    than ``shingle_words`` words is found where its words stand in a row, one
    of fewer than ``LEAST_WORDS`` only as a whole document.  Texts without words, and null texts, neither
    leak nor are leaked.  Repeated rows count once.  ``doc_key`` tells rows
    apart whose id is null or repeated: the hash of id and text.
    """
    shingles = stored(item_shingles(items, item_id, text_col, shingle_words, threshold), "item_shingles")
    context = docs.sparkSession.sparkContext
    signed = context.broadcast(bit_table(shingles.where("signed")))
    every = context.broadcast(bit_table(shingles))
    # At most one length for each number of words below a shingle's.
    words = F.size(F.split("shingle", " "))
    short = shingles.select(words.alias("n")).where(f"n >= {LEAST_WORDS} and n < {shingle_words}").distinct().collect()
    lengths = [shingle_words, *(r.n for r in short)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for key, doc, text in zip(batch["doc_key"], batch["doc_id"], batch["text"]):
                candidate, found = False, set()
                folded = _folded(text)
                for n in lengths:
                    for words in word_runs(folded, n):
                        slots = _slots(words, n)
                        hits = np.flatnonzero(marked(every.value, slots))
                        if len(hits):
                            candidate = candidate or bool(marked(signed.value, slots[hits]).any())
                            found |= {b" ".join(words[i : i + n]) for i in hits.tolist()}
                if candidate:
                    out += zip(repeat(key), repeat(doc), (s.decode("utf-8", "replace") for s in found))
            yield pd.DataFrame(out, columns=["doc_key", "doc_id", "shingle"])

    rows = docs.select(doc_key(doc_id, text_col), F.col(doc_id).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    hits = rows.mapInPandas(search, "doc_key long, doc_id string, shingle string").distinct()
    return (
        hits.join(shingles.drop("slot"), "shingle")
        .groupBy("doc_key", "doc_id", "item_key", "item_id", F.col("size").alias("n_shingles"))
        .agg(F.count(F.lit(1)).alias("n_found"), F.bool_or("signed").alias("candidate"))
        .where(F.col("candidate") & (F.col("n_found") >= F.lit(threshold) * F.col("n_shingles") - 1e-9))
        .select(
            "doc_key",
            F.col("doc_id").cast(docs.schema[doc_id].dataType).alias("doc_id"),
            F.col("item_id").cast(items.schema[item_id].dataType).alias("item_id"),
            "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"),
        )
    )


def doc_key(doc_id: str = "doc_id", text_col: str = "text"):
    return F.xxhash64(doc_id, text_col).alias("doc_key")


def without_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no item, with their columns."""
    leaked = stored(find_leaks(docs, items, doc_id, text_col=text_col, **options).select("doc_key").distinct(), "leaks")
    key = F.xxhash64(docs[doc_id], docs[text_col])
    return docs.join(leaked, key == leaked["doc_key"], "left_anti")
