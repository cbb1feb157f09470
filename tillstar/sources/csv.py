"""The product catalogue CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.conform import conform_types
from tillstar.schemas import RAW_PRODUCTS
from tillstar.sources.storage import file_ends, to_hadoop_uri


def read_csv_table(spark: SparkSession, address: str, multi_line: bool = True, ends_with_newline: bool = True) -> DataFrame:
    """Read a UTF-8 CSV with a header row, every column as text.

    Quoted cells may span lines (``multiLine``; such files split per file). A
    blank first header cell is named ``_c0``. Missing-value tokens are left as
    text here; the product cleaner turns its configurable token list into nulls.
    A row with too few or too many cells, as in a truncated file, raises an error. So
    does a file that ends within a line, since its last cell may be cut off; turn
    ``ends_with_newline`` off for exports that leave out the last line break.
    """
    for path, end in file_ends(spark, address, 1) if ends_with_newline else ():
        if end not in b"\r\n":
            raise ValueError(f"malformed CSV file, its last line has no end: {path}")
    return (spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
            .option("multiLine", multi_line).option("encoding", "UTF-8")
            .option("inferSchema", False).csv(to_hadoop_uri(address)))


def read_product_catalog(spark: SparkSession, address: str, multi_line: bool = True) -> DataFrame:
    """The product CSV conformed to the raw product schema (``_c0`` as bigint)."""
    return conform_types(read_csv_table(spark, address, multi_line), RAW_PRODUCTS)
