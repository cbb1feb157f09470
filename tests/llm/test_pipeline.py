"""All stages of the corpus pipeline on a small corpus."""

from __future__ import annotations

import os

import corpus_pipeline
from tillstar.llm.mixing import mix_documents


def words(stem: str, n: int = 60) -> str:
    """Made-up words."""
    return " ".join(f"{stem}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))


def test_the_right_documents_reach_the_sequences(spark, make_docs, scratch):
    near = f"{words('alo')} more"
    rows = [(1, words("alo"), "xx", "web"), (1, words("bri"), "xx", "web"), (0, near, "xx", "web"), (2, near.upper(), "xx", "web"),
            (3, "12 34 !", "xx", "web"), (4, None, "xx", "web"), (5, words("cru"), "xx", "web"), (6, f"{words('cru')} end", "xx", "web"),
            (7, words("dwe"), None, "web"), (None, words("fle"), "xx", "web")]
    make_docs(*rows).withColumnRenamed("n_chars", "mix").write.parquet(os.path.join(scratch, "documents.parquet"))
    kept, left = spark.read.parquet(os.path.join(scratch, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        left[name] = sorted((r.doc_id is None, r.doc_id, (r.text or "")[:3].lower()) for r in kept.collect())
    named = [(False, 1, "alo"), (False, 1, "bri"), (False, 2, "alo"), (False, 5, "cru"), (False, 6, "cru"), (False, 7, "dwe"), (True, None, "fle")]
    assert left["language ID"] == sorted([(False, 0, "alo"), *named])
    assert left["exact dedup"] == named  # of equal texts the largest id stays
    assert left["n-gram Jaccard join"] == [r for r in named if r not in ((False, 2, "alo"), (False, 6, "cru"))]
    packed = corpus_pipeline.run(spark, scratch)
    # One source shares 150 % of all sizes, so every document is there once or twice.
    assert {r.doc_id for r in packed.collect()} <= {1, 5, 7, None} and packed.filter("start = 0").count() >= 5
    assert packed.filter("offset + length(ids) / 4 > 2048").count() == 0


def test_columns_may_have_the_names_of_the_mix(make_docs):
    docs = make_docs((1, "a b", None, "x"), (2, "c d e", None, "y")).toDF("doc_id", "text", "mix", "source", "__size")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= 2


def test_whole_texts_reach_workers_in_small_batches(spark, make_docs, scratch, monkeypatch):
    make_docs(*((i, "a b") for i in range(3000))).write.parquet(os.path.join(scratch, "documents.parquet"))
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []

    def pack(*given):
        spark.conf.set(setting, "10000")
        packed = corpus_pipeline.pack_sequences(*given)
        seen.append(spark.conf.get(setting))
        return packed

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("packing", pack)])
    before = spark.conf.get(setting)
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert seen == ["1024"] and spark.conf.get(setting) == before
    # Groups of more documents than a batch are still packed as one.
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3000
