"""Edit distances of many pairs against the usual table, pair by pair."""

import random

import numpy as np

from regweave.llm.edits import edit_distances


def one_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_distances_equal_the_table():
    # Made-up texts of mixed lengths, with letters outside ASCII, and edited copies.
    chance = random.Random(1)
    pairs = []
    for _ in range(600):
        text = chance.choices("abcdé😀 ", k=chance.choice([0, 1, 2, 5, 20, 60, 130]))
        copy = list(text)
        for _ in range(chance.choice([0, 1, 3, 9, 30])):
            at = chance.randrange(len(copy) + 1)
            copy[at:at + chance.choice([0, 1, 2])] = chance.choices("abcd", k=chance.choice([0, 1, 2]))
        pairs.append(("".join(text), "".join(copy)))
    most = np.array([chance.choice([0, 1, 2, 5, 12, 40]) for _ in pairs])
    want = [min(one_distance(a, b), m + 1) for (a, b), m in zip(pairs, most)]
    assert edit_distances([a for a, _ in pairs], [b for _, b in pairs], most).tolist() == want


def test_wide_bands():
    # Made-up texts that differ in more than 200 places.
    text = "".join(random.Random(2).choices("abcd", k=900))
    other = text[:100] + "x" * 250 + text[350:]
    assert edit_distances([text, text], [other, text], np.array([300, 300])).tolist() == [one_distance(text, other), 0]
