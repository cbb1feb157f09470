"""Conformance to the typed warehouse schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each schema field with ``try_cast`` (bad text becomes null, never an
    error) and order columns as the schema does; missing fields are null and
    unknown columns pass through after the schema's own."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(f"`{field.name}`"))
        else:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{n}`") for n in df.columns if n not in schema.fieldNames()]
    return df.select(*cols, *extra)
