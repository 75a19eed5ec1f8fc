"""Every stage of the corpus pipeline on a folder of made-up documents."""

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    text = lambda: " ".join(rng.choices(words, k=120)) + "."
    rows = [(i, text(), "en", f"src{i % 2}", 0) for i in range(60)]
    leaked = rows[5][1][100:400]
    rows += [(100, rows[7][1], "en", None, 0), (101, None, None, None, None), (102, "short", "en", "src0", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        ids[name] = {r.doc_id for r in docs.collect()}
    assert ids["quality_rules"] == {*range(60), 100}
    assert ids["near_duplicates"] == set(range(60))
    assert ids["decontamination"] == set(range(60)) - {5}
    assert ids["sharding"] == ids["mixing"] <= ids["decontamination"]
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]


def test_one_document_of_each_group_stays_without_unique_ids(spark):
    rng = random.Random(4)
    # Texts made up for the test.
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (2, b), (3, c), (3, c), (4, d), (1, d), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (2, b), (3, c), (1, d), (4, e)], key=str)
