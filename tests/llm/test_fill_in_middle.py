"""Fill-in-the-middle examples against a plain cut of the token list. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from salesvault.llm import jobs
from salesvault.llm.fill_in_middle import TokenSkipList, fill_in_middle, original_text, token_starts

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")


def test_skip_list_finds_the_characters_before_every_rank():
    rng = random.Random(5)
    for length in [0, 1, 2, 17, *rng.choices(range(5000), k=40)]:
        text = "".join(rng.choices("abZé1 \n<😀", k=length))
        starts = [m.start() for m in TOKEN.finditer(text)]
        assert list(token_starts(text, piece=7)) == starts
        tokens = TokenSkipList(text)
        assert [tokens.offset(rank) for rank in range(len(starts) + 1)] == [*starts, length]


def test_the_sparsest_lane_stays_short():
    tokens = TokenSkipList("a " * 50_000)
    assert len(tokens.lanes) > 3 and len(tokens.lanes[-1][0]) < 16


def plain_example(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    made = {i: "".join(rng.choices("abcXYZ é\n.,1<", k=rng.randint(0, 400))) for i in range(150)}
    return made | {200: None, 201: "", 202: "one", 203: "a <S> b", 204: "x <P", 205: "S> <M <P", 206: "long " * 60_000, None: "no id here"}


def test_examples(spark, texts):
    # The output's own column names, taken by columns of other meaning.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, form string, n int").repartition(3)
    rows = fill_in_middle(docs).withColumn("original", original_text(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain_example(i, t) for i, t in texts.items()}
    assert {r.doc_id: r.original for r in rows} == {i: t or "" for i, t in texts.items()}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []
    assert fill_in_middle(docs.unionByName(docs)).distinct().count() == len(texts)


def test_job_returns_digests(spark, texts, tmp_path):
    spark.createDataFrame([(i, t) for i, t in texts.items() if i is not None], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.middle_examples(spark, str(tmp_path)).collect():
        assert (r.output_sha256, r.restored_sha256) == (sha(plain_example(r.doc_id, texts[r.doc_id])[-1]), sha(texts[r.doc_id] or ""))
