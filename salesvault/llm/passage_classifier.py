"""Document quality by attention-based multiple-instance learning.

Labels mark whole documents, though often only some passages give the verdict.
Every passage of a document is encoded; gated attention weights, learned from
the document labels, say how much each passage counts; and the weighted sum of
the encoded passages is scored.

The model is small and is fitted on a bounded sample of labelled documents
(``SAMPLE``), whose passage features are computed by Spark.  Scoring reads
every passage of every document, one document at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.llm.words import word_runs

# Labelled documents to fit on at most: those with the smallest hashed ids.
SAMPLE = 3000
PASSAGE_WORDS = 64
ENCODED, GATES, STEPS, BATCH = 24, 12, 400, 256

# 128 byte frequencies (bytes from 128 up count as one) and four measures of the words.
FEATURES = 132


def passage_features(text: str | None) -> np.ndarray:
    """One row of features per passage; a text without words is one empty passage."""
    rows = []
    for words in word_runs((text or "").encode("utf-8", "replace"), 1):
        for start in range(0, len(words), PASSAGE_WORDS):
            part = words[start : start + PASSAGE_WORDS]
            data = np.frombuffer(b" ".join(part), np.uint8)
            row = np.empty(FEATURES, np.float32)
            row[:128] = np.sqrt(np.bincount(np.minimum(data, 127), minlength=128) / len(data))
            row[128:] = len(set(part)) / len(part), sum(a == b for a, b in zip(part, part[1:])) / len(part), len(data) / len(part) / 10, len(part) / PASSAGE_WORDS
            rows.append(row)
    return np.stack(rows) if rows else np.zeros((1, FEATURES), np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of documents whose passages start at rows ``first``, and what the gradient needs."""
    doc = np.repeat(np.arange(len(first)), np.diff(first, append=len(x)))
    h = np.tanh((x - m["mean"]) / m["spread"] @ m["encode"] + m["bias"])
    g, s = np.tanh(h @ m["value"]), _sigmoid(h @ m["gate"])
    weight = (g * s) @ m["attend"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[doc])
    weight /= np.add.reduceat(weight, first)[doc]
    z = np.add.reduceat(weight[:, None] * h, first)
    return _sigmoid(z @ m["score"] + m["offset"]), doc, h, g, s, weight, z


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """The model's arrays, fitted by Adam on documents given as arrays of passage features."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    m = {
        "encode": draw(FEATURES, ENCODED), "bias": np.zeros(ENCODED), "value": draw(ENCODED, GATES), "gate": draw(ENCODED, GATES),
        "attend": draw(GATES), "score": draw(ENCODED), "offset": np.zeros(1),
    }
    fixed = {"mean": every.mean(0), "spread": every.std(0) + 0.02}
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: the share of label 1 for everyone
        share = (labels.sum() + 1) / (len(labels) + 2)
        return m | fixed | {"score": np.zeros(ENCODED), "offset": np.array([np.log(share / (1 - share))])}
    mean, square = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = rng.choice(len(bags), min(BATCH, len(bags)), replace=False)
        x, y = np.concatenate([bags[i] for i in chosen]), labels[chosen]
        first = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
        p, doc, h, g, s, weight, z = _forward(m | fixed, x, first)
        error = (p - y) / len(y)
        dz = error[:, None] * m["score"]
        da = (h * dz[doc]).sum(1)
        de = weight * (da - np.add.reduceat(weight * da, first)[doc])
        dg, ds = de[:, None] * m["attend"] * s * (1 - g**2), de[:, None] * m["attend"] * g * s * (1 - s)
        dh = (weight[:, None] * dz[doc] + dg @ m["value"].T + ds @ m["gate"].T) * (1 - h**2)
        grads = {
            "encode": ((x - fixed["mean"]) / fixed["spread"]).T @ dh + 1e-4 * m["encode"], "bias": dh.sum(0), "value": h.T @ dg, "gate": h.T @ ds,
            "attend": (g * s).T @ de, "score": z.T @ error, "offset": np.array([error.sum()]),
        }
        for k, grad in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.999 * square[k] + 0.001 * grad**2
            m[k] -= 0.01 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return m | fixed


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; the score is near 1 where label 1 is likely.

    ``labels`` (``id_col`` and ``label_col``, 0 or 1) are what the model may
    learn from; rows with a null id or label are ignored.  Only the text enters
    a score.  Texts that are null or without words are scored as one empty
    passage.  Without labels of both kinds all scores are the same.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("label")
    )
    known = known.orderBy(F.xxhash64("of"), "of", "label").limit(sample)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "passages": [passage_features(t).tobytes() for t in batch["text"]]})

    # ``known`` has at most ``sample`` rows.
    fitted = docs.join(F.broadcast(known), F.col(id_col) == F.col("of")).select("label", F.col(text_col).alias("text"))
    taught = fitted.mapInPandas(encode, "label int, passages binary").toPandas()
    taught = taught.sort_values(["passages", "label"], ignore_index=True)  # the same model however tasks finish
    bags = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in taught["passages"]]
    model = docs.sparkSession.sparkContext.broadcast(fit(bags, taught["label"].to_numpy(float)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 200):
                rows = batch.iloc[part : part + 200]
                texts = [passage_features(t) for t in rows["text"]]
                first = np.cumsum([0, *map(len, texts[:-1])])
                yield pd.DataFrame({"doc_id": rows["doc_id"], "score": _forward(model.value, np.concatenate(texts), first)[0]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(score, "doc_id long, score double")
