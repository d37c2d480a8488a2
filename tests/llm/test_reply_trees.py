"""Branches of reply trees against plain walks, and formatted texts against the turns they were made of."""

import random
from collections import defaultdict

import pytest

from regweave.llm.reply_trees import escape, format_turns, formatted_branches, read_turns, unescape

SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double, place string, known int"

# Made-up texts that look like the template's own marks.
TRICKY = ["", "plain", "<|end|>\n", "<\\|end|\\>", "\\", "<", "|", "|>", "<|assistant|>", "<\\\\|", "a <| b |> c\\", "<|>", "|\\>|>", "😀<|\n"]


def test_escaping_is_reversible():
    for text in TRICKY + ["".join(random.Random(i).choices("<>|\\ a", k=9)) for i in range(3000)]:
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text) and "|>" not in escape(text)


def test_turns_are_read_back():
    chance = random.Random(1)
    for _ in range(300):
        turns = [(chance.choice(["user", "assistant", "", "end", "a|", "<|x"]), chance.choice(TRICKY)) for _ in range(chance.randrange(6))]
        text, spans = format_turns(turns)
        assert read_turns(text) == turns
        assert [unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]


def walked(rows, branches):
    """The branches of each conversation, by walking up from every leaf."""
    nodes = defaultdict(dict)
    for conv, message, parent, role, text, score, *_ in rows:
        nodes[conv][message] = (parent, role or "", text or "", score or 0)
    found = []
    for conv, tree in nodes.items():
        paths = []
        for leaf in set(tree) - {p for p, *_ in tree.values()}:
            path = [leaf]
            while tree[path[-1]][0] in tree and len(path) <= len(tree):
                path.append(tree[path[-1]][0])
            if len(path) <= len(tree):
                paths.append((-sum(tree[m][3] for m in path) / len(path), -len(path), leaf, path[::-1]))
        found += [(conv, i + 1, [tree[m][1:3] for m in p[3]]) for i, p in enumerate(sorted(paths)[:branches])]
    return sorted(found)


@pytest.mark.parametrize("branches", [None, 2])
def test_branches_equal_walks(spark, branches):
    chance = random.Random(5)
    rows = [(conv, m, chance.randrange(m) if m and chance.random() < .95 else chance.choice([None, 99]), chance.choice(["user", "assistant", None]),
             chance.choice([*TRICKY, None]), chance.choice([None, 0.5, 1.0, 2.0]), "x", 1) for conv in range(12) for m in range(conv * 2)]
    rows += [(50, m, m - 1 if m else None, "user", f"{m}", 1.0, "x", 1) for m in range(37)]  # a long chain
    rows += [(60, 1, 2, "user", "circle", 1.0, "x", 1), (60, 2, 1, "user", "circle", 1.0, "x", 1), (60, 3, 1, "user", "hangs on it", 1.0, "x", 1)]
    copies = [rows[5], rows[40], (None, 1, None, "user", "no conversation", 1.0, "x", 1), (1, None, None, "user", "no id", 1.0, "x", 1)]
    got = formatted_branches(spark.createDataFrame(rows + copies, SCHEMA).repartition(5), branches).collect()
    assert sorted((r.conv_id, r.branch, read_turns(r.formatted)) for r in got) == walked(rows, branches)
    assert all(r.n_turns == len(read_turns(r.formatted)) for r in got)


def test_empty_table(spark):
    assert formatted_branches(spark.createDataFrame([], SCHEMA)).count() == 0
