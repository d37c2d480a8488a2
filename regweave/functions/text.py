"""Column rules for text: scrubbing, MD5 keys, log-line fields and word tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters deleted from every text value before it enters a document:
# backslash, apostrophe and double quote.
SCRUBBED_CHARS = "\\'\""


def scrub(col: Column | str) -> Column:
    """Delete backslashes, apostrophes and double quotes; nulls stay null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, SCRUBBED_CHARS, "")


def scrub_table(df: DataFrame) -> DataFrame:
    """Scrub every top-level string column; other columns pass unchanged."""
    return df.select(*[
        scrub(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def name_key(name: Column | str) -> Column:
    """32-digit lower-case hex MD5 of the UTF-8 scrubbed name; a null name hashes 'none'."""
    c = F.col(name) if isinstance(name, str) else name
    return F.md5(F.coalesce(scrub(c), F.lit("none")))


def fingerprints(name: Column | str) -> dict[str, Column]:
    """The MD5 of the scrubbed name in three forms: hex-32, its middle 16 digits, Base64."""
    hex32 = name_key(name)
    return {
        "md5_32": hex32,
        "md5_16": F.substring(hex32, 9, 16),
        "md5_b64": F.base64(F.unhex(hex32)),
    }


def fingerprint_keys(df: DataFrame, col: str = "name",
                     forms: tuple[str, ...] = ("md5_32", "md5_16", "md5_b64")) -> DataFrame:
    """Add MD5 keys of a text column in the chosen forms (see :func:`fingerprints`)."""
    fp = fingerprints(col)
    return df.select("*", *[fp[f].alias(f) for f in forms])


def structure_logs(df: DataFrame, names: dict[str, int], value: str = "value") -> DataFrame:
    """Add named columns taken from 1-based space-separated fields of a log line column."""
    return df.select("*", *[field(value, pos).alias(name) for name, pos in names.items()])


def fields(value: Column | str) -> Column:
    """Split a log line into fields: trailing spaces removed, then every single space splits."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(c), " ", -1)


def field(value: Column | str, n: int) -> Column:
    """The 1-based field ``n`` of a log line, null when the line is shorter."""
    return F.get(fields(value), n - 1)


def tokens(line: Column | str) -> Column:
    """Word tokens of a line: split at every single space, trailing empty tokens dropped.

    An empty line yields one empty token and an all-space line none, which is
    how a split that drops trailing empty strings behaves.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    return (F.when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))
