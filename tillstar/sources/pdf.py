"""Card tables extracted from PDF pages, as a Spark job over a folder of PDFs.

Files are distributed with Spark's binary-file source; each task hands a file's
bytes to a pluggable extractor that returns one table per page (a pandas
DataFrame with the page's header as columns). Page tables are aligned by column
name to the requested columns (missing columns are null, extra ones ignored)
and tagged with the file name and the 1-based page number.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.storage import to_hadoop_uri

PageExtractor = Callable[[bytes], Iterable[pd.DataFrame]]


def read_pdf_tables(spark: SparkSession, address: str, extractor: PageExtractor,
                    columns: list[str], skip_unreadable: bool = False,
                    file_glob: str = "*.pdf") -> DataFrame:
    """Stack the page tables of every PDF under ``address`` by column name.

    An unreadable file raises, failing the job, unless ``skip_unreadable`` is set.
    """
    cols = list(columns)
    out_schema = ", ".join([f"`{c}` string" for c in cols] +
                           ["source_file string", "page_number int"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(path)
                try:
                    pages = list(extractor(bytes(content)))
                except Exception as exc:
                    if skip_unreadable:
                        continue
                    raise RuntimeError(f"unreadable PDF {path}: {exc}") from exc
                for number, page in enumerate(pages, start=1):
                    aligned = pd.DataFrame({c: page[c].astype("string") if c in page.columns
                                            else pd.Series([None] * len(page), dtype="string")
                                            for c in cols})
                    aligned["source_file"] = name
                    aligned["page_number"] = number
                    yield aligned

    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .load(to_hadoop_uri(address)).select("path", "content"))
    return files.mapInPandas(extract, out_schema)
