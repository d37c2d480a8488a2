"""Each operator against a brute-force version or an exact round trip, over small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regweave.llm import (contamination, licenses, near_duplicates, packing, quality_ranking, quality_rules,
                          repeated_passages, secrets, token_files)

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "ma", "ne", "po", "ri", "su", "ta") for b in ("n", "r", "s", "lek", "mi", "vo")]
ODD = [(None, None), (None, "null id"), (7, None), (8, ""), (9, " \n\t "), (10, "é" * 500), (11, "same same"), (11, "same same"),
       (12, "a <|endoftext|> b c")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = ODD + [(100 + i, prose(i, 20 + 7 * i)) for i in range(40)] + [(200, prose(1, 3000))]
    # An extra column whose name the operators use themselves.
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def expected_ids(docs, file, end):
    library = Tokenizer.from_file(file)
    return [(r.doc_id, np.array(library.encode(r.text or "", add_special_tokens=False).ids + [end], "<u4")) for r in docs.collect()]


def test_token_files_round_trip(spark, docs, tokenizer_dir, tmp_path):
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    token_files.write_token_files(docs, f"{tmp_path}/out", file, end_id=1)
    found = token_files.read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    want = expected_ids(docs, file, 1)
    assert Counter((r.doc_id, bytes(r.tokens)) for r in found) == Counter((i, t.tobytes()) for i, t in want)
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.tokens) // 4 for r in found])[:-1].tolist()
    some = token_files.read_token_files(spark, f"{tmp_path}/out", [105, 200]).collect()
    assert {r.doc_id for r in some} == {105, 200}


def test_damaged_frame_is_noticed(spark, docs, tokenizer_dir, tmp_path):
    token_files.write_token_files(docs.where("doc_id = 200"), f"{tmp_path}/out", f"{tokenizer_dir}/word_bpe_49k.json", 1)
    file = next(p for p in (tmp_path / "out").glob("part-*") if p.stat().st_size)
    content = file.read_bytes()
    table, kind = token_files.seek_table(content)
    entry = table[0].copy()
    entry["check"] += 1
    with pytest.raises(ValueError):
        token_files.read_frame(content, entry, kind)


def test_packing_places_every_id_once(docs, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = packing.pack_documents(docs, file, end_id=2, capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len(t) for _, t in expected_ids(docs, file, 2))
    places = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places[r.sequence_id]
        places[r.sequence_id] += r.length
    assert max(places.values()) <= 64 and len(places) <= sum(places.values()) / 64 + 3
    ids = dict(expected_ids(docs, file, 2))[200]
    for r in (r for r in rows if r.doc_id == 200):
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_rule_ledger_counts(docs):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        return len(words), sum(map(len, words)), len(covered)

    ledger = quality_rules.rule_ledger(docs)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in ledger.collect()) == Counter(
        (r.doc_id, *count(r.text)) for r in docs.collect())
    few = {r.rule: r for r in quality_rules.ablations(ledger, "v1").collect()}["few_words"]
    assert few.failing == ledger.where("n_words < 50").count() >= few.only_this


def test_ranking_tells_noise_from_prose(spark):
    rows = [(i, prose(i, 80) if i % 3 else " ".join(f"{w}###" for w in prose(i, 80).split())) for i in range(300)] + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (1, None)], "doc_id long, quality int")
    found = quality_ranking.scored_documents(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id and r.doc_id not in (7, 8, 9, 10, 11, 12)]
    assert held and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    one_sided = quality_ranking.scored_documents(docs, labels.where("quality = 1"))
    assert one_sided.where("predicted = 0").count() == 0


def test_ranking_learns_from_every_marked_document(spark):
    # 30,000 made-up documents, three in four of them bad; each is told by its own value of the first feature.
    n = len(quality_ranking.FEATURES)
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("quality"),
                                      *[(F.col("id") if i == 0 else F.lit(0)).cast("double").alias(name) for i, name in enumerate(quality_ranking.FEATURES)])
    pairs = quality_ranking.preference_pairs(rows, 7_500, 22_500).select(F.col("good")[0].alias("good"), F.col("bad")[0].alias("bad"), F.size("good").alias("n"))
    assert pairs.where((F.col("good") % 4 != 0) | (F.col("bad") % 4 == 0) | (F.col("n") != n)).count() == 0
    assert pairs.agg(F.countDistinct("good"), F.countDistinct("bad")).first() == (7_500, 22_500)


def test_ranking_without_held_out_documents_learns_all_labels(spark):
    # Made-up texts; the only ones marked bad have ids that are kept out otherwise.
    apart = [i for i in range(300) if zlib.crc32(str(i).encode()) % 4 == 2]
    rows = [(i, " ".join(f"{w}###" for w in prose(i, 80).split()) if i in apart else prose(i, 80)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i not in apart)) for i in range(300)], "doc_id long, quality int")
    poor = quality_ranking.scored_documents(docs, labels, hold_out=False).where("predicted = 0")
    assert {r.doc_id for r in poor.collect()} == set(apart)
    assert quality_ranking.scored_documents(docs, labels).where("predicted = 0").count() == 0


def test_near_duplicate_classes(spark):
    base = prose(1, 300).split()
    rows = [(300 + i, " ".join(base[:5 * i] + ["new"] + base[5 * i + 1:])) for i in range(1, 40)]
    rows += [(50, prose(2, 300)), (51, prose(2, 300).upper()), (52, " ".join(base[:200])), *ODD]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows) and {classes[300 + i] for i in range(1, 40)} == {301}
    assert classes[50] == classes[51] == 50 and classes[52] == 52 and classes[7] == classes[8] == 7


def test_copies_that_are_similar_to_one_original_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 100)
    rng, base = random.Random(3), [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 1001):
        words = base.copy()
        for k, at in enumerate(rng.sample(range(5, 295), 5)):
            words[at] = f"new{i}x{k}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 1001)}


def test_signatures_estimate_weighted_similarity():
    units = np.random.default_rng(0).integers(0, 2**63, 1200).astype(np.uint64)
    owner = np.repeat([0, 1], [1000, 1000])
    found = near_duplicates.signatures(owner, np.concatenate([units[:1000], units[200:]]), 2, 2000)
    assert abs((found[0] == found[1]).mean() - 800 / 1200) < 0.05


def test_contamination(spark):
    items = [(i, prose(1000 + i, 30)) for i in range(20)] + [(90, "too short"), (91, None)]
    edited = items[3][1].split()
    edited[10], edited[20] = "zz", "other"
    rows = [(1, f"{prose(1, 50)} {items[2][1].upper()}! {prose(2, 9)}"), (2, f"{prose(3, 5)} {' '.join(edited)} {prose(4, 50)}"),
            (3, " ".join(items[5][1].split()[:10]) + prose(5, 90)), (4, "too short"), *ODD]
    found = contamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"), block_items=8).collect()
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in found} == {(1, 2, False), (2, 3, True)}


def test_edit_distance_to_a_part():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rng = random.Random(0)
    for _ in range(300):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(1, 30))) for _ in range(2))
        places = {c: sum(1 << k for k, x in enumerate(item) if x == c) for c in set(item)}
        assert contamination.Item(0, item, places).edits(text) == plain(item, text)


@pytest.mark.parametrize("group", [2, 2000])
def test_repeated_passages(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_CONTEXTS", group)
    rng, length = random.Random(2), 40
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 300))) * rng.randint(1, 2)) for i in range(40)] + ODD
    rows += [(300 + i, prose(i, 20) + prose(99, 30) + prose(50 + i, 20)) for i in range(8)]
    texts = [(t or "").encode() for _, t in rows]
    strings = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if strings[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(t, gone) if not g)
        want[doc_id, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length)
    assert Counter(tuple(r) for r in found.drop("kept").collect()) == want


def test_license_notices(spark):
    rows = [(1, f"{prose(1, 30)}\nreleased under the  MIT license\n{prose(2, 30)}"), (2, "Licensed under CC BY 4.0."), (3, prose(3, 60)), *ODD]
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()
    assert {(r.doc_id, r.line, r.license, r.dice) for r in found} == {(1, 1, "MIT", 1.0), (2, 0, "CC-BY-4.0", 1.0)}


def test_secrets(spark):
    rng = random.Random(4)
    # Made-up credentials.
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'{prose(i, 9)} token = "{k}" {prose(i, 9)} {"".join(rng.choices(WORDS, k=8))} end', "src") for i, k in enumerate(keys)]
    rows += [(*r, None) for r in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    candidates = secrets.with_dictionary(secrets.secret_candidates(docs, docs["source"]), docs)
    labelled = secrets.labelled_by_rule(candidates.where("doc_id < 40"))
    found = secrets.score_secrets(candidates, labelled).where("doc_id >= 40 and score >= 0.5").collect()
    assert {r.candidate for r in found} == set(keys[40:])
    assert secrets.score_secrets(candidates, labelled.limit(0)).where("score < 1").count() == 0
