"""Free-text money amounts ("1,000.50万美元", "（人民币）200万元", "1.5E+3万元") to exact decimals.

The parse is a chain of projections over native string functions, so it runs
inside whole-stage code generation.  The unit dictionary (unit text to currency
label) is joined on the leftover unit text; it is a small, fixed lookup table.

Rules, in order:

1. Trim, then delete commas, ASCII and full-width parentheses, U+00A0, spaces,
   U+3000 and the words ``null`` / ``NULL``.
2. Reject (null amount, currency ``''``) a null value, one containing a
   ``dddd-dd-dd`` date, or one without any digit.
3. The amount is the first ``digits.digits``, else the first digit run; every
   occurrence of it is deleted and the rest is the unit.
4. The first ``E`` with an optional sign and digits is deleted from the unit and
   gives a signed power of ten (default 0).
5. ``.``, ``-`` and ``+`` are deleted, then every occurrence of the first
   remaining digit run.
6. An empty unit means 人民币 with no multiplier; a unit found in the dictionary
   gives its currency and a factor of 10,000 when it contains 万; any other unit
   is ``unknown_unit`` with a null amount.

Amounts are unsigned and exact: the digits are scaled by a power of ten in
decimal arithmetic and rounded once, half up, to six places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


AMOUNT_TYPE = "decimal(38,6)"
DEFAULT_CURRENCY = "人民币"
TEN_THOUSAND = "万"

# Deleted before parsing: comma, ASCII and full-width parentheses, no-break
# space, space, ideographic space.
_NOISE_CHARS = ",()（）  　"


def _scaled(digits: str, exponent: str) -> Column:
    """``digits * 10**exponent`` as decimal(38,6), rounded half up once; null on overflow."""
    return F.expr(f"""
        CASE
          WHEN {digits} IS NULL OR {exponent} IS NULL THEN NULL
          WHEN {exponent} >= 0 THEN try_cast(try_multiply({digits},
               try_cast(concat('1', repeat('0', {exponent})) AS decimal(38,0))) AS {AMOUNT_TYPE})
          WHEN {exponent} >= -37 THEN try_cast(try_divide({digits},
               try_cast(concat('1', repeat('0', -{exponent})) AS decimal(38,0))) AS {AMOUNT_TYPE})
          ELSE CAST(0 AS {AMOUNT_TYPE})
        END""")


def unit_dictionary(lookup: DataFrame, dict_name: str = "unit") -> DataFrame:
    """(unit, unit_currency) rows of a code dictionary table, one per unit text."""
    return (lookup.where(F.col("dict") == dict_name)
            .select(F.col("code").alias("_dict_unit"), F.col("label").alias("_dict_currency"))
            .dropDuplicates(["_dict_unit"]))


def normalize_amounts(df: DataFrame, col: str, units: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``{prefix}amount`` decimal(38,6), ``{prefix}currency`` and ``{prefix}status``.

    ``units`` holds ``(_dict_unit, _dict_currency)`` as made by :func:`unit_dictionary`.
    Status is ``ok``, ``unknown_unit`` or ``rejected``; only ``ok`` carries an amount.
    """
    p = prefix
    tmp = [f"_{p}{n}" for n in ("clean", "num", "rest", "exp", "unit", "digits", "exp10")]
    clean, num, rest, exp, unit, digits, exp10 = tmp
    out = df.withColumn(
        clean,
        F.regexp_replace(F.translate(F.trim(F.col(col)), _NOISE_CHARS, ""), "null|NULL", ""))
    rejected = (F.col(col).isNull()
                | F.col(clean).rlike(r"\d{4}-\d{2}-\d{2}")
                | ~F.col(clean).rlike(r"\d"))
    first_dec = F.regexp_extract(F.col(clean), r"\d+\.\d+", 0)
    first_int = F.regexp_extract(F.col(clean), r"\d+", 0)
    out = out.withColumn(num, F.when(rejected, None)
                         .otherwise(F.when(first_dec != "", first_dec).otherwise(first_int)))
    out = out.withColumn(rest, F.expr(f"replace({clean}, {num}, '')"))
    exp_text = F.regexp_extract(F.col(rest), r"E([+-]?\d+)", 1)
    out = (out.withColumn(exp, F.when(exp_text == "", F.lit(0))
                          .otherwise(F.expr(f"try_cast(regexp_extract({rest}, 'E([+-]?\\\\d+)', 1) as int)")))
              .withColumn(rest, F.regexp_replace(F.col(rest), r"(?s)^(.*?)E[+-]?\d+", "$1")))
    no_marks = F.translate(F.col(rest), ".-+", "")
    out = out.withColumn(rest, no_marks)
    first_run = F.regexp_extract(F.col(rest), r"\d+", 0)
    out = out.withColumn(unit, F.when(first_run == "", F.col(rest))
                         .otherwise(F.expr(f"replace({rest}, regexp_extract({rest}, '\\\\d+', 0), '')")))
    out = out.join(units, F.col(unit) == F.col("_dict_unit"), "left")
    frac_len = F.when(F.instr(F.col(num), ".") > 0,
                      F.length(F.col(num)) - F.instr(F.col(num), ".")).otherwise(F.lit(0))
    wan = F.when(F.col(unit).contains(TEN_THOUSAND), F.lit(4)).otherwise(F.lit(0))
    out = (out.withColumn(digits, F.expr(f"try_cast(replace({num}, '.', '') as decimal(38,0))"))
              .withColumn(exp10, F.col(exp) - frac_len + F.when(F.col(unit) == "", F.lit(0)).otherwise(wan)))
    known = (F.col(unit) == "") | F.col("_dict_unit").isNotNull()
    status = (F.when(rejected, F.lit("rejected"))
               .when(known & F.col(exp).isNotNull(), F.lit("ok"))
               .otherwise(F.lit("unknown_unit")))
    amount = F.when(status == "ok", _scaled(digits, exp10))
    currency = (F.when(status != "ok", F.lit(""))
                 .when(F.col(unit) == "", F.lit(DEFAULT_CURRENCY))
                 .otherwise(F.col("_dict_currency")))
    out = (out.withColumn(f"{p}amount", amount.cast(AMOUNT_TYPE))
              .withColumn(f"{p}currency", currency)
              .withColumn(f"{p}status", status))
    return out.drop(*tmp, "_dict_unit", "_dict_currency")
