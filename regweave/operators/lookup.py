"""Dictionary lookups: decoding codes against small code tables.

Dictionaries (provinces, industries, currency units, blacklists) are joined,
never collected into Python.  Spark broadcasts a dictionary while its size in
bytes is under the session's threshold and shuffles it beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def code_dictionary(lookup: DataFrame, dict_name: str) -> DataFrame:
    """``(code, label)`` of one dictionary of the code table, one row per code."""
    return (lookup.where(F.col("dict") == dict_name)
            .select("code", "label").dropDuplicates(["code"]))


def decode_codes(df: DataFrame, col: Column | str, dictionary: DataFrame, out: str,
                 upper: bool = False, on_null: str | None = None,
                 on_miss: str | None = None) -> DataFrame:
    """Add ``out`` = the dictionary label of ``col``.

    ``upper`` upper-cases the value before an exact match.  ``on_null`` is the
    result for a null value and ``on_miss`` for a value not in the dictionary.
    The dictionary holds ``(code, label)``; extra rows per code must already be
    removed, so the join never multiplies rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.upper(c) if upper else c
    tmp_key, tmp_code, tmp_label = f"_{out}_key", f"_{out}_code", f"_{out}_label"
    d = dictionary.select(F.col("code").alias(tmp_code), F.col("label").alias(tmp_label))
    joined = (df.withColumn(tmp_key, key)
              .join(d, F.col(tmp_key) == F.col(tmp_code), "left"))
    label = (F.when(c.isNull(), F.lit(on_null))
              .when(F.col(tmp_code).isNull(), F.lit(on_miss))
              .otherwise(F.col(tmp_label)))
    return joined.withColumn(out, label).drop(tmp_key, tmp_code, tmp_label)


def decode_province(df: DataFrame, base_col: str, lookup: DataFrame, out: str = "province") -> DataFrame:
    """Province name of a registry ``base`` code: upper-cased exact match, '' for null, null if unknown."""
    return decode_codes(df, base_col, code_dictionary(lookup, "province"), out,
                        upper=True, on_null="", on_miss=None)


def decode_industry(df: DataFrame, code_col: str, lookup: DataFrame, out: str = "industry") -> DataFrame:
    """Industry label of a category code: exact match; '' for a null, empty or unknown code."""
    return decode_codes(df, code_col, code_dictionary(lookup, "industry"), out,
                        upper=False, on_null="", on_miss="")
