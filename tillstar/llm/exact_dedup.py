"""Exact deduplication that stays even when one text fills much of the corpus.

Equal texts are combined in three steps, and each step groups by the whole
normalised text beside its digest, so two texts count as copies only when they
are identical:

1. every map task combines the copies it holds (Spark's partial aggregate),
2. the survivors are combined per digest and salt, the salt being the task they
   came from, so a hot text meets in several reducers rather than in one,
3. the few winners of the salts are combined into one row per text.

Only ids and digests take part in the join that hands the decision back to
every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text.

    ``lower`` does the same for texts of ASCII characters and is much faster,
    so only other texts are translated character by character.
    """
    body = F.coalesce(text, F.lit(""))
    return F.when(F.length(body) == F.octet_length(body), F.lower(body)) \
        .otherwise(F.translate(body, _UPPER, _UPPER.lower()))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = 32) -> DataFrame:
    """Decide for every document whether it stays among its exact copies.

    Returns one row per input row: ``(id, keep_id, group_size, kept, text_sha256)``.
    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the largest id stays (null ids lose to any other; if all are
    null they stay). Rows that repeat an id together with its text are one
    document and share its decision; ``group_size`` counts every row. An empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), fold_ascii_case(F.col(text_col)).alias("body"))
    rows = rows.select("id", "body", F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"))
    salted = rows.withColumn("salt", F.spark_partition_id() % salts) \
        .groupBy("digest", "salt", "body").agg(F.max("id").alias("top"), F.count(F.lit(1)).alias("n"))
    whole = salted.groupBy("digest", "body").agg(F.max("top").alias("top"), F.sum("n").alias("n"))
    # One text per digest, or the run stops: copies are never decided by digest alone.
    winners = whole.groupBy("digest").agg(F.max("top").alias("keep_id"), F.sum("n").alias("group_size"),
                                          F.count(F.lit(1)).alias("texts")) \
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.lit("two different texts share one SHA-256 digest")).cast("bigint")))
    return rows.select("id", "digest").join(winners.drop("texts"), "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Of rows that repeat an id together with its text any one stays, also if
    that id is null.
    """
    def key(id_: Column, digest: Column) -> Column:
        return F.concat(digest, F.coalesce(F.concat(F.lit("="), id_.cast("string")), F.lit("")))

    kept = exact_copies(docs, id_col, text_col).filter("kept").select(key(F.col(id_col), F.col("text_sha256")).alias("__key"))
    digest = F.sha2(F.encode(fold_ascii_case(docs[text_col]), "UTF-8"), 256)
    # Grouped by the key of the join, so the documents are not dealt out again.
    return docs.withColumn("__key", key(docs[id_col], digest)).join(kept, "__key", "left_semi") \
        .dropDuplicates(["__key"]).drop("__key")
