"""Each stage of the corpus pipeline on small made-up documents, with columns named like its own."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, n_chars long, _id string, text_hash string, copies int"


def prose(seed, n=60):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(1) + " more"), (4, f"{prose(4)}\n{prose(5)}"), (5, f"{prose(5)}\n{prose(6)}"),
             (6, f"{prose(7)} {prose(100, 20)} {prose(8)}"), (7, None), (8, ""), (9, prose(9)), (9, prose(9)), (None, prose(10))]
    return spark.createDataFrame([(i, t, len(t or ""), "mine", "too", 5) for i, t in texts], SCHEMA)


def kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all((r["_id"], r.text_hash, r.copies) == ("mine", "too", 5) for r in rows)
    return {(r.doc_id, r.text) for r in rows}, len(rows)


def test_repeated_lines_go(spark, docs):
    rows, n = kept(P.drop_repeated_lines(spark, docs, ""))
    assert n == docs.count()
    assert {(1, prose(1)), (2, ""), (5, prose(6)), (7, None), (8, ""), (9, prose(9))} <= rows


def test_one_of_each_class_stays(spark, docs):
    rows, n = kept(P.keep_one_of_each_class(spark, docs, ""))
    ids = [i for i, _ in rows]
    assert n == len(rows) and 1 in ids and not {2, 3} & set(ids) and {4, 5, 6, 9, None} <= set(ids)


def test_contaminated_documents_go(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(100, 20)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows, n = kept(P.drop_contaminated(spark, docs, str(tmp_path)))
    assert n == docs.count() - 1 and 6 not in {i for i, _ in rows}


def test_poor_documents_go(spark, tmp_path):
    # Made-up quality: good documents are prose, poor ones repeat one word.
    rows = [(i, prose(i) if i % 2 else "buy now " * 40, 0, "mine", "too", 5) for i in range(200)]
    spark.createDataFrame([(i, i % 2, 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found, n = kept(P.keep_good_documents(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)))
    assert n == 100 and all(i % 2 for i, _ in found)
