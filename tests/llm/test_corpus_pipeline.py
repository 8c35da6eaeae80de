"""The document pipeline on small rows made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm.source_mix import mix_sources


def test_encoded_documents_tell_their_mixed_order(spark, scratch_dir):
    # Texts of very different length, so that files are not read in the order they were written in.
    rows = [(i, "ab"[i % 3 == 0], f"word{i} " * (1 + 400 * (i % 97 == 0)), 100_000) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    path = os.path.join(scratch_dir, "mixed")
    corpus_pipeline.mix(spark, docs, "").write.option("maxRecordsPerFile", 50).parquet(path)
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(path), "").select("doc_id", "position").collect()
    order = [r["doc_id"] for r in mix_sources(docs).orderBy("slot", F.xxhash64("doc_id")).collect()]
    assert [r["doc_id"] for r in encoded] != order
    assert sorted(r["position"] for r in encoded) == list(range(600))
    assert [r["doc_id"] for r in sorted(encoded, key=lambda r: r["position"])] == order


def test_all_stages_on_odd_rows(spark, scratch_dir):
    # Made-up documents: copies, near copies, a shared passage, poor texts, nulls and repeated rows.
    text = lambda seed, n=120: " ".join(f"{seed}w{i * 7919 % 1000}." if i % 9 == 8 else f"{seed}w{i * 7919 % 1000}" for i in range(n))
    shared = text("s", 60)
    rows = [(i, text(f"d{i}"), "en", f"s{i % 3}", "old") for i in range(30)]
    rows += [(40, text("d1"), "en", None, "old"), (41, text("d2") + " more", None, "s1", None), (3, text("d3"), "en", "s0", "old")]
    rows += [(50 + i, f"{text(f'p{i}')} {shared} {text(f'q{i}')}", "en", "s2", "old") for i in range(3)]
    rows += [(60, None, "en", "s1", "old"), (61, "", "en", "s1", "old"), (62, "too short", "en", "s1", "old"), (63, "ha " * 400, "en", "s1", "old"), (None, text("n"), "en", "s1", "old")]
    docs = spark.createDataFrame([(*r[:4], len(r[1] or ""), r[4]) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, position string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r["position"] for r in got) == list(range(len(got)))
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in got) == [(False, i) for i in [*range(30), 50, 51, 52]] + [(True, None)]
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[5]["text"] == text("d5") and by_id[5]["token_ids"]
    assert shared not in by_id[50]["text"] and by_id[50]["text"].startswith(text("p0")[:-6])
