"""The operators applied to landed tables, with results that can be compared.

Each function takes ``(spark, source_dir)``, runs one operator over a whole
table and derives digests where the operator's own output is texts, ids or files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.llm import (chat, exact_dedup, language_id, lexical_search, licenses, mixing, ngram_join, packing, sharding,
                          token_counts, token_files, vector_search)
from tillstar.llm.scratch import Scratch
from tillstar.sources.raw import table_path

#: End-of-text ids that follow each document.
PACKED_END, STORED_END = 1, 2


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    packed = packing.pack_documents(_read(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), PACKED_END)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = _read(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by sharing four fifths of their five-word shingles."""
    return ngram_join.similar_documents(_read(spark, source_dir, "documents"))


def exact_copy_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of equal documents stays."""
    return exact_dedup.exact_copies(_read(spark, source_dir, "documents"))


def mixed_document_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.with_copies(docs, mixing.plan_mix(docs))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                      (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    folder = Scratch(spark, "token-files").folder
    token_files.write_token_files(_read(spark, source_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), STORED_END)
    return token_files.read_token_files(spark, folder)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and the learnt text, read back from formatted conversations."""
    formatted = chat.format_conversations(turns)
    back, learnt = chat.parse(F.col("formatted")), chat.text_under_mask(F.col("formatted"), F.col("loss_spans"))
    read = formatted.select("conv_id", back.alias("turns"), learnt.alias("learnt"), F.length("formatted").alias("chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.col("chars").cast("bigint").alias("formatted_chars"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.scan_licenses(_read(spark, source_dir, "documents"))


def unigram_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    return token_counts.count_tokens(_read(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return vector_search.search(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their words."""
    return lexical_search.rank_documents(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly the same number of bytes."""
    dealt = sharding.shard_documents(_read(spark, source_dir, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
