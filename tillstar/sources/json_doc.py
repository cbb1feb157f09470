"""One JSON document read as a table.

The sale-time events arrive as a single JSON document in one of three layouts:

* ``records``: ``[{"col": v, ...}, ...]``
* ``columns``: ``{"col": {"row": v, ...}, ...}`` (pandas' default ``to_json``)
* ``lists``:   ``{"col": [v, ...], ...}``

A large list of ``records`` is cut at the ends of its records and parsed by many
tasks. That needs records without objects or closing braces in their values; other
lists, and the other layouts, are parsed by one task per file. Row ids repeat across
files, so rows are keyed by file too. Values are kept as text, as the raw layer requires.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.sources.storage import file_ends, to_hadoop_uri

#: Each layout with the end of its documents, from the last value on.
LAYOUTS = {"records": rb"(?:\}|\[)\s*\]\s*", "columns": rb"(?:\}|\{)\s*\}\s*", "lists": rb"(?:\]|\{)\s*\}\s*"}


def read_json_table(spark: SparkSession, address: str, layout: str,
                    columns: list[str]) -> DataFrame:
    """Read JSON documents at ``address`` in ``layout`` into ``columns`` (all strings).

    A broken document raises an error; it never reads as an empty table. So does
    text after the document's end, unless it ends like a document itself.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {[*LAYOUTS]}")
    for path, end in file_ends(spark, address, 1 << 12):
        if not re.search(LAYOUTS[layout] + rb"\Z", end):
            raise ValueError(f"malformed JSON document, it doesn't end as {layout} do: {path}")
    uri = to_hadoop_uri(address)
    if layout == "records":
        schema = ", ".join(f"`{c}` string" for c in columns)
        pieces = _pieces(spark, uri)
        if _are_records(pieces):
            text = F.concat(F.regexp_replace("value", r"\A\s*[\[,]", ""), F.lit("}"))
            return (pieces.filter("kind != 'end'")
                    .select(F.from_json(text, schema, {"mode": "FAILFAST"}).alias("record")).select("record.*"))
        return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(uri)
    docs = (spark.read.option("wholetext", True).text(uri)
            .select(F.input_file_name().alias("file"), "value"))
    if layout == "columns":
        parsed = docs.select("file", F.explode(F.from_json(
            "value", "map<string, map<string, string>>", {"mode": "FAILFAST"})).alias("col", "cells"))
        cells = parsed.select("file", "col", F.explode("cells").alias("row", "v"))
    else:
        parsed = docs.select("file", F.explode(F.from_json(
            "value", "map<string, array<string>>", {"mode": "FAILFAST"})).alias("col", "cells"))
        cells = parsed.select("file", "col", F.posexplode("cells").alias("row", "v"))
    wide = cells.groupBy("file", "row").pivot("col", list(columns)).agg(F.first("v"))
    return wide.select(*[F.col(f"`{c}`") for c in columns])


def _pieces(spark: SparkSession, uri: str) -> DataFrame:
    """The text before each closing brace, and what it is: the ``first`` or the ``next`` record, the ``end`` or ``other``."""
    pieces = spark.read.option("lineSep", "}").text(uri).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    # Without escapes and whole strings, a quote that is left opens a string that holds the brace.
    unescaped = F.replace(F.replace("value", F.lit("\\\\")), F.lit('\\"'))
    marks = F.regexp_replace(unescaped, '"[^"]*"', "")
    return pieces.withColumn("kind", F.when(~F.is_valid_utf8("value"), "other")
                             .when(marks.rlike(r'\A\s*\[\s*\{[^"{]*\z'), "first")
                             .when(marks.rlike(r'\A\s*,\s*\{[^"{]*\z'), "next")
                             .when(marks.rlike(r"\A\s*\]\s*\z"), "end").otherwise("other"))


def _are_records(pieces: DataFrame) -> bool:
    """Whether in every file the pieces are a first record, next ones and an end, in this order."""
    files = pieces.groupBy("file").agg(
        F.min_by("kind", "place").alias("start"), F.max_by("kind", "place").alias("stop"),
        F.count_if(F.col("kind") != "next").alias("others"))
    return files.filter("start != 'first' OR stop != 'end' OR others != 2").isEmpty()
