"""Counts that describe the form of a text: words, letters, symbols and what it repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from regweave.llm.spans import BASE, Texts, map_texts, mixed, span_hashes, text_hash, text_slices

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_marks", "n_stutters"]


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(flags, dtype=np.int64))
    return sums[ends[1:]] - sums[ends[:-1]]


def _in_each(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Codes of the distinct pairs of text and hash."""
    return pd.factorize(mixed(hashes + owner.astype(np.uint64) * np.uint64(BASE)))[0]


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of each text.

    Words are separated by ASCII white space.  ``word_chars`` are the code
    points in words; ``n_dup_lines`` the lines with a word that equal an earlier
    line; ``n_repeat_words`` the words in runs of three that the text has at
    least twice; ``n_stutters`` the words equal to the one before.  Letters, digits and ``n_marks`` (exclamation marks) are ASCII.
    """
    data, ends, n = texts.data, texts.ends, len(texts.ends) - 1
    kinds = np.zeros(256, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 1
    space = kinds[data].astype(bool)
    first = ~space
    first[1:] &= space[:-1]
    first[ends[:-1][ends[:-1] < ends[1:]]] = ~space[ends[:-1][ends[:-1] < ends[1:]]]
    last = ~space
    last[:-1] &= space[1:]
    last[ends[1:][ends[:-1] < ends[1:]] - 1] = ~space[ends[1:][ends[:-1] < ends[1:]] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = texts.prefix_sums()
    owner = np.searchsorted(ends, starts, "right") - 1
    words = span_hashes(sums, starts, stops)
    out = {"n_words": np.bincount(owner, minlength=n), "word_chars": _per_text(~space & (data & 0xC0 != 0x80), ends)}

    for name, members in (("n_symbols", SYMBOLS), ("n_upper", range(65, 91)), ("n_lower", range(97, 123)),
                          ("n_digits", range(48, 58)), ("n_marks", b"!")):
        kinds[:] = 0
        kinds[list(members)] = 1
        out[name] = _per_text(kinds[data], ends)

    codes = _in_each(owner, words)
    seen = np.unique(codes, return_index=True)[1]
    out["n_distinct_words"] = np.bincount(owner[seen], minlength=n)

    out["n_stutters"] = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)

    runs = words[:-2] * np.uint64(3) + mixed(words[1:-1]) * np.uint64(5) + mixed(mixed(words[2:])) * np.uint64(7)
    inside = owner[:-2] == owner[2:]
    codes = _in_each(owner[:-2][inside], runs[inside])
    twice = np.zeros(len(words), bool)  # a run that starts here is there at least twice
    twice[:-2][inside] = np.bincount(codes)[codes] > 1 if len(codes) else False
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=n)

    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([ends[:-1], breaks + 1]))
    text = np.concatenate([np.arange(n), np.searchsorted(ends, breaks, "right") - 1])
    order = np.argsort(np.concatenate([ends[:-1], breaks + 1]), kind="stable")
    text = text[order]
    finish = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begins)], ends[text + 1])
    word_sums = np.append(0, np.cumsum(~space))
    full = word_sums[np.maximum(finish, begins)] > word_sums[begins]
    lines, text = span_hashes(sums, begins[full], finish[full]), text[full]
    out["n_lines"] = np.bincount(text, minlength=n)
    distinct = np.unique(_in_each(text, lines), return_index=True)[1]
    out["n_dup_lines"] = out["n_lines"] - np.bincount(text[distinct], minlength=n)
    return out


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the counts of every text of ``docs``, in one pass; a null text counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column("text")):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, last - first) for c in ("doc_id", "text_hash")],
                     *[pa.array(found[c], pa.int64()) for c in COUNTS]], ["doc_id", "text_hash", *COUNTS])

    return map_texts(
        docs.select("doc_id", text_hash().alias("text_hash"), "text"), count, "doc_id long, text_hash long, " + ", ".join(f"{c} long" for c in COUNTS))
