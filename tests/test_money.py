"""Free-text capital parsing, on hand-made strings covering each rule."""

from decimal import Decimal

import pytest

from regweave.functions.money import normalize_amounts

UNITS = [("万", "人民币"), ("万元", "人民币"), ("万元人民币", "人民币"), ("人民币万元", "人民币"),
         ("元人民币", "人民币"), ("万美元", "美元"), ("万元港元港币", "港元"), ("万元", "人民币")]

CASES = [
    ("500万元人民币", "5000000", "人民币", "ok"),
    ("1,000.50万美元", "10005000", "美元", "ok"),
    ("（人民币）200万元", "2000000", "人民币", "ok"),
    ("30万元港元（港币）", "300000", "港元", "ok"),
    ("8000", "8000", "人民币", "ok"),
    ("100元人民币", "100", "人民币", "ok"),
    ("-50万", "500000", "人民币", "ok"),
    ("10万5", "100000", "人民币", "ok"),
    (" 336.32 万元 ", "3363200", "人民币", "ok"),
    ("1.5E+3万元", "15000000", "人民币", "ok"),
    ("1.5E+3", "1500", "人民币", "ok"),
    ("1.5E-2万元", "150", "人民币", "ok"),
    ("100元", None, "", "unknown_unit"),
    ("2亿元", None, "", "unknown_unit"),
    ("100万元(实缴50万元)", None, "", "unknown_unit"),
    ("未公开", None, "", "rejected"),
    ("null", None, "", "rejected"),
    ("", None, "", "rejected"),
    (None, None, "", "rejected"),
    ("1.5万2017-05-24", None, "", "rejected"),
    ("2017-05-24", None, "", "rejected"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    units = spark.createDataFrame(UNITS, "_dict_unit string, _dict_currency string").dropDuplicates(["_dict_unit"])
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    rows = normalize_amounts(df, "raw", units).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_capital_case(parsed, i):
    raw, amount, currency, status = CASES[i]
    r = parsed[i]
    assert r["status"] == status, raw
    assert r["currency"] == currency, raw
    assert r["amount"] == (Decimal(amount) if amount is not None else None), raw


def test_duplicate_units_do_not_multiply_rows(parsed):
    assert len(parsed) == len(CASES)
