"""How many edited benchmark items are found, up to the operator's own limit, and licences in repeated rows."""

import random
import string

import pytest

from regweave.llm import licenses
from regweave.llm.contamination import contaminated_documents


def edited(text, share, chance):
    """``text`` with a share of its characters changed, added or deleted; the edit distance may be smaller."""
    letters = list(text)
    for _ in range(int(len(text) * share)):
        at, new = chance.randrange(len(letters)), chance.choice(string.ascii_lowercase)
        letters[at:at + chance.choice([0, 1, 1])] = chance.choice([[], [new]])
    return "".join(letters)


@pytest.mark.parametrize("share", [0.15, 0.2])
def test_edited_items_are_found(spark, share):
    chance = random.Random(7)
    words = ["".join(chance.choices(string.ascii_lowercase, k=chance.randint(2, 9))) for _ in range(400)]  # made-up words
    items = [(i, " ".join(chance.choices(words, k=chance.randint(15, 50)))) for i in range(300)]
    docs = [(i, f"before it {edited(text, share, chance)} and after") for i, text in items]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len({r.doc_id for r in found}) >= 0.9 * len(items)


def test_repeated_rows_do_not_add_up(spark):
    schema = "doc_id long, text string"
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    rows = [(1, "This software is licensed to you only.")] * 2 + [(2, "Released under the MIT License.")] * 3
    found = licenses.license_notices(spark.createDataFrame(rows, schema), templates).collect()
    assert [(r.doc_id, r.license, r.dice) for r in found] == [(2, "MIT", 1.0)] * 3


def test_dice_equals_brute_force(spark):
    chance = random.Random(2)
    templates = [t for t in licenses.TEMPLATES if len(t[1]) < 200]
    pairs = lambda text: set(zip((w := "".join(c if c.isalnum() else " " for c in text.lower()).split()), w[1:]))
    rows = []
    for i in range(120):
        words = chance.choice(templates)[1].split()
        for _ in range(chance.randrange(4)):
            words[chance.randrange(len(words))] = chance.choice(["the", "other", "license"])
        rows.append((i, " ".join(words)))
    want = {}
    for i, text in rows:
        best = max((2 * len(pairs(text) & pairs(t)) / (len(pairs(text)) + len(pairs(t))) for _, t in templates), default=0)
        if best >= 0.8:
            want[i] = round(best, 9)
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(templates, "license string, text string"))
    assert {r.doc_id: round(r.dice, 9) for r in found.collect()} == want


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]
