"""Scrubbing, name keys, log fields, word tokens and stage lines."""

from regweave.functions import text as T


def test_scrub_and_keys(spark):
    # Names made up for the test.
    df = spark.createDataFrame([('甲"公司',), (None,), ("a\\b'c “d”",)], "name string")
    rows = df.select(T.scrub("name").alias("s"), *[c.alias(n) for n, c in T.fingerprints("name").items()]).collect()
    assert rows[0]["s"] == "甲公司" and rows[0]["md5_32"] == "02927a983eef1ad3f14dfe344e18f2f7"
    assert rows[1]["s"] is None and rows[1]["md5_32"] == "334c4a4c42fdb79d7ebc3e73b517e6f8"
    assert rows[2]["s"] == "abc “d”"
    assert rows[0]["md5_16"] == rows[0]["md5_32"][8:24]


def test_tokens(spark):
    lines = ["a b a", "", "   ", "a  b ", None, "x"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(T.tokens("value")).collect()]
    assert got == [["a", "b", "a"], [""], [], ["a", "", "b"], None, ["x"]]


def test_fields(spark):
    df = spark.createDataFrame([("u1 p1 mobile_phone  ",), ("u2",), ("u3  x",)], "value string")
    got = [tuple(r) for r in df.select(*[T.field("value", i) for i in (1, 2, 3)]).collect()]
    assert got == [("u1", "p1", "mobile_phone"), ("u2", None, None), ("u3", "", "x")]
