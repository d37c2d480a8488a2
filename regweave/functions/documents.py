"""JSON documents: rendering nested rows as JSON text, parsing them back, patching fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps are written and read as ISO-8601 with microseconds and the zone
# offset, so a document survives a text round trip exactly.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}


def render(struct_col: Column) -> Column:
    """JSON text of a struct; null fields are omitted, empty lists kept as ``[]``."""
    return F.to_json(struct_col, JSON_OPTIONS)


def parse(text: Column | str, schema: StructType) -> Column:
    """Struct from JSON text under a known schema; absent fields become null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema, JSON_OPTIONS)


def patch_documents(df: DataFrame, col: str, schema: StructType, updates: dict[str, Column],
                    out: str | None = None) -> DataFrame:
    """Parse JSON documents, add or overwrite fields, and render them again.

    ``schema`` must list every field to keep; ``updates`` maps a field name to
    an expression over the parsed document, available as the column ``doc``.
    """
    parsed = df.withColumn("doc", parse(col, schema))
    doc = F.col("doc")
    for name, value in updates.items():
        doc = doc.withField(name, value)
    return parsed.withColumn(out or col, render(doc)).drop("doc")
