"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)`` and
returns a DataFrame; ``run`` writes every step's result to the session's shared
folder and reads it back for the next, so a lost executor costs one step at most.
All steps but the last return the columns of ``docs``. Steps that send whole texts
to Python workers leave the session with small Arrow batches, as their results are
computed when written; ``run`` sets the size back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import exact_dedup, language_id, mixing, ngram_join, packing
from tillstar.llm.memory import keep_batches_small, return_memory, small_batches
from tillstar.llm.scratch import Scratch
from tillstar.sources.raw import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: no text or no letters. The rest get the predicted language.

    If no document has a language to learn from, theirs stays null.
    """
    keep_batches_small(spark)
    kept = language_id.keep_identified(docs, language_id.train(docs))
    return_memory()  # training takes place here, and the driver needs its room for the steps that follow
    return kept


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents as often as the sources' weights ask."""
    keep_batches_small(spark)
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048."""
    keep_batches_small(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path, end_id=1)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``source_dir``."""
    docs, scratch = spark.read.parquet(table_path(source_dir, "documents")), Scratch(spark, "pipeline")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, source_dir))
    return docs
