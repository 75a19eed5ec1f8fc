"""Removal of lines that many documents share, against a count in plain Python. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from salesvault.llm import jobs
from salesvault.llm.frequent_lines import drop_frequent_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_shared(rows, min_documents, min_chars=1):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    found = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or found[key(line)] < min_documents]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    shared = ["Home | News", " home | news\t", "HOME | NEWS\r", "Élan", "élan", "", "  ", " ", "K", "K", "k"]
    own = lambda: "".join(rng.choices("abc ", k=12))
    made = [(i, "\n".join(rng.choice([rng.choice(shared), own()]) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    # Once per document, however often it stands there.
    made += [(60, "\n".join(["many times"] * 20)), (61, "many times"), (62, "\n".join(f"line {i}\nHome | News" for i in range(5000)))]
    return [*made, (63, None), (64, ""), (65, "\n"), (None, "K\nno id"), (None, None), made[0], (1, "another text, same id\nK")]


@pytest.mark.parametrize("min_documents, min_chars", [(10, 1), (3, 1), (1, 1), (3, 2), (3, 0), (1000, 1)])
def test_lines_in_many_documents_go(spark, rows, min_documents, min_chars):
    # The output's own column names, taken by columns of other meaning.
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, kept string, at int").repartition(4)
    got = drop_frequent_lines(docs, min_documents=min_documents, min_chars=min_chars).collect()
    assert sorted((tuple(r) for r in got), key=str) == without_shared(rows, min_documents, min_chars)


def test_empty_table(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_returns_digests(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [(i, n, d, hashlib.sha256(kept.encode()).hexdigest()) for i, n, d, kept in without_shared(rows, 10)]
    assert sorted((tuple(r) for r in jobs.shared_lines(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
