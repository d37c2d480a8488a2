"""Encoding texts with public tokenizers, each distinct word once.

A tokenizer never merges across the blank before a word, so the ids of a text
are the ids of its words in turn.  ``WordEncoder`` tests whether that holds for
the given tokenizer and encodes a text whole wherever word borders are not
certain, so its ids equal those of the library.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from regweave.llm.spans import Texts, gather, span_hashes, text_slices

BLANK, LINE_END = 32, 10


def word_starts(texts: Texts) -> np.ndarray:
    """Where words start, each with the one blank before it; other runs of blanks and line ends are words too."""
    data, n = texts.data, len(texts.data)
    space = (data == BLANK) | (data == LINE_END)
    start = np.zeros(n + 1, bool)
    after = np.ones(n, bool)  # the next byte is a word's, in the same text
    after[:-1] = ~space[1:]
    after[texts.ends[1:][texts.ends[1:] > 0] - 1] = False
    start[1:n] = space[1:] & ~space[:-1] | ~space[1:] & (data[:-1] == LINE_END)
    start[:n] |= space & after
    start[texts.ends] = True
    return np.flatnonzero(start[:n])


class WordEncoder:
    """Encodes texts; keeps the ids of up to ``cache_words`` words for the texts that follow."""

    def __init__(self, tokenizer_json: str, cache_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_words = cache_words
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._unsure = re.compile("|".join([r"[^\S \n]", *special]))
        parts = ["ab", " cd", "\n", "ef", " ", " gh"]
        self._by_word = self._whole(["".join(parts)])[0].tolist() == np.concatenate(self._whole(parts)).tolist()
        self._forget()

    def _forget(self) -> None:
        # Hashes of known words in order, each with its place in the arrays below.
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.asarray(e.ids, np.uint32) for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn and their number in each: encoded as the lines of one text, which costs less."""
        found = self._tokenizer.encode("\n".join(words), add_special_tokens=False)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes + 1) - 1
        at = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        word = np.searchsorted(stops, at)
        inside = at < np.append(stops, 0)[word]  # not the line end after a word
        return np.asarray(found.ids, np.uint32)[inside], np.bincount(word[inside], minlength=len(words))

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        """Add words to the cache; a count of -1 marks words whose texts are to be encoded whole."""
        # Blanks would join the line ends around them, and special tokens may take them in.
        alone = [i for i, w in enumerate(words) if w.isspace() or self._unsure.search(w)]
        parts = self._whole([words[i] for i in alone])
        joined = words.copy()
        for i in alone:
            joined[i] = ""
        ids, count = self._words([w for w in joined if w])
        known = np.ones(len(words), bool)
        known[alone] = False
        counts = np.zeros(len(words), np.int64)
        first = np.zeros(len(words), np.int64)
        counts[known], first[known] = count, np.cumsum(count) - count
        counts[alone] = [len(p) for p in parts]
        first[alone] = len(ids) + np.cumsum(counts[alone]) - counts[alone]
        counts[[i for i in alone if self._unsure.search(words[i])]] = -1
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._places = np.insert(self._places, at, order + len(self._count))
        self._first = np.append(self._first, first + len(self._ids))
        self._ids = np.concatenate([self._ids, ids, *parts])
        self._count = np.append(self._count, counts)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The places of words in the cache, -1 for new ones."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        order = np.argsort(hashes)
        at = np.minimum(np.searchsorted(self._hashes, hashes[order]), len(self._hashes) - 1)
        place = np.empty(len(hashes), np.int64)
        place[order] = np.where(self._hashes[at] == hashes[order], self._places[at], -1)
        return place

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where each text's ids end (with a leading 0)."""
        data, n = texts.data.tobytes(), len(texts.ends) - 1
        text = lambda i: data[texts.ends[i]:texts.ends[i + 1]].decode("utf-8", "replace")
        if not self._by_word:
            found = self._whole([text(i) for i in range(n)])
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
        starts = word_starts(texts)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        codes, distinct = pd.factorize(span_hashes(texts.prefix_sums(), starts, stops))
        if len(self._count) > self._cache_words:
            self._forget()
        place = self._find(distinct)
        if len(new := np.flatnonzero(place < 0)):
            at = np.zeros(len(distinct), np.int64)
            at[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn([data[starts[i]:stops[i]].decode("utf-8", "replace") for i in at[new]], distinct[new])
            place[new] = np.arange(len(self._count) - len(new), len(self._count))
        words = place[codes]
        counts = self._count[words]
        owner = np.searchsorted(texts.ends, starts, "right") - 1
        whole = np.unique(owner[counts < 0])
        counts[np.isin(owner, whole)] = 0
        ids = self._ids[gather(self._first[words], counts)]
        sizes = np.bincount(owner, counts, n).astype(np.int64)
        ends = np.append(0, np.cumsum(sizes))
        if len(whole):
            found = dict(zip(whole.tolist(), self._whole([text(i) for i in whole])))
            parts = [found.get(i, ids[ends[i]:ends[i + 1]]) for i in range(n)]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, ends


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process; tasks that follow one another share its cache."""
    return WordEncoder(tokenizer_json)


def tokenizer_text(path: str) -> str:
    """The tokenizer's definition, read once by the caller and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_column(column: pa.Array, tokenizer_json: str, end_id: int):
    """``(row, ids)`` of each text of a column, null as empty, with ``end_id`` after the last id."""
    for first, last, texts in text_slices(column):
        ids, ends = word_encoder(tokenizer_json).encode(texts)
        for i in range(last - first):
            yield first + i, np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id))
