"""Finding benchmark items inside documents.

A run of words as long as an item matches it if the weighted similarity of
their shingles reaches a threshold. Such a run can lack only a small part of
the item's weight, so of any shingles that weigh more than that part together
it must hold at least one. Each item has a few such anchors, rare ones first;
the runs around an anchor in a document are all compared with the item, so no
match is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweave.llm.common import shingle_hashes, small_batches, text_of

#: Sums of the same weights in another order differ by less than this part.
ROUNDING = 1e-9

NOT_WORD = re.compile(r"[\W_]+")
HIT = "array<struct<item_id:long,similarity:double,first_word:int,last_word:int>>"


class _WordHashes(dict):
    """The hash of each word's letters and digits in lower case; 0 if it has none."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        letters = NOT_WORD.sub("", word.lower())
        self[word] = found = xxh64_intdigest(letters.encode("utf-8", "surrogatepass")) or 1 if letters else 0
        return found


KNOWN = _WordHashes()


def shingles_of(text: str, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; case, punctuation and layout don't matter."""
    words = text.split()
    hashes = np.fromiter(map(KNOWN.__getitem__, words), np.uint64, len(words))
    hashes = hashes[hashes != 0]
    return shingle_hashes(hashes, size) if len(hashes) >= size else hashes[:0]


class ItemIndex:
    """Benchmark items ready to be looked up in documents.

    ``items`` are pairs of id and text. An item of fewer words than a shingle
    has no shingles and is never found.
    """

    def __init__(self, items: Iterable[tuple[int, str]], shingle_words: int = 5, least: float = 0.8) -> None:
        self.size, self.least = shingle_words, least
        hashed = [(i, h) for i, t in items if len(h := shingles_of(t, shingle_words))]
        self.ids, self.lengths = [i for i, _ in hashed], [len(h) for _, h in hashed]
        self.counts = [Counter(h.tolist()) for _, h in hashed]
        holders = Counter(s for counts in self.counts for s in counts)
        self.weights = {s: 1 / n for s, n in holders.items()}
        self.totals = [sum(self.weights[s] * n for s, n in counts.items()) for counts in self.counts]
        anchors = sorted((s, k) for k in range(len(hashed)) for s in self._anchors(k))
        self.anchors = np.array([s for s, _ in anchors], np.uint64)
        self.owners = np.array([k for _, k in anchors], np.int64)
        # Most shingles of a document are no anchor, which their last bits tell at once.
        self.last_bits = np.uint64((1 << max(16, (16 * len(anchors)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.last_bits) + 1, bool)
        self.maybe[self.anchors & self.last_bits] = True

    def _anchors(self, item: int) -> Iterator[int]:
        """Shingles of an item of which every matching run holds one."""
        spare = (1 - self.least + ROUNDING) * self.totals[item]
        for s, n in sorted(self.counts[item].items(), key=lambda c: (-self.weights[c[0]], c[0])):
            yield s
            spare -= self.weights[s] * n
            if spare < 0:
                return

    def similarity(self, item: int, hashes: np.ndarray) -> float:
        """Weighted Jaccard similarity of shingles with their counts; one that many items share weighs less."""
        a, b = self.counts[item], Counter(hashes.tolist())
        weight = self.weights.get
        both = sum(weight(s, 1.0) * min(n, b[s]) for s, n in a.items() if s in b)
        either = sum(weight(s, 1.0) * n for s, n in (a | b).items())
        return both / either

    def search(self, texts: Iterable[str]) -> list[list[tuple]]:
        """For each text its items: id, similarity, first and last word of the best matching run.

        A run that reaches past either end of the text is as long as the text allows.
        """
        return [self._items_in(shingles_of(text, self.size)) for text in texts]

    def _items_in(self, hashes: np.ndarray) -> list[tuple]:
        places = np.flatnonzero(self.maybe[hashes & self.last_bits])
        if not len(places):
            return []
        start, stop = (np.searchsorted(self.anchors, hashes[places], side) for side in ("left", "right"))
        near: dict[int, list[int]] = {}
        for place, a, b in zip(places.tolist(), start.tolist(), stop.tolist()):
            for item in self.owners[a:b].tolist():
                near.setdefault(item, []).append(place)
        found = ((item, self._best_run(hashes, item, np.array(at))) for item, at in sorted(near.items()))
        return [(self.ids[item], *run) for item, run in found if run]

    def _best_run(self, hashes: np.ndarray, item: int, places: np.ndarray) -> tuple[float, int, int] | None:
        """The most similar run that holds one of ``places``, the first among equals."""
        length, best = self.lengths[item], None
        for group in np.split(places, np.flatnonzero(np.diff(places) >= length) + 1):
            begin = np.arange(group[0] - length + 1, group[-1] + 1)
            first, end = np.maximum(begin, 0), np.minimum(begin + length, len(hashes))
            for k, bound in self._bounds(hashes, item, first, end):
                if best and bound <= best[0] + ROUNDING:
                    break
                similar = self.similarity(item, hashes[first[k] : end[k]])
                if similar >= self.least and (not best or similar > best[0]):
                    best = similar, int(first[k]), int(end[k]) + self.size - 2
        return best

    def _bounds(self, hashes: np.ndarray, item: int, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, float]]:
        """Runs that may match and what their similarity is at most, highest first: a shingle counts as shared however often it occurs."""
        shingles, counts = hashes[first[0] : end[-1]].tolist(), self.counts[item]
        weights = np.array([self.weights.get(s, 1.0) for s in shingles])
        shared = weights * np.array([s in counts for s in shingles])
        every, both = (np.concatenate([[0.0], w.cumsum()]) for w in (weights, shared))
        every, both = (w[end - first[0]] - w[first - first[0]] for w in (every, both))
        bounds = np.round(both / (self.totals[item] + every - both), 9)
        likely = np.flatnonzero(bounds >= self.least - 2 * ROUNDING)
        order = likely[np.argsort(-bounds[likely], kind="stable")]
        return zip(order.tolist(), bounds[order].tolist())


def item_hits(text: Column, benchmark: DataFrame, least: float = 0.8) -> Column:
    """An array of the benchmark items found in a text, as ``HIT`` describes.

    ``benchmark`` has ``item_id`` and ``text``; items without text are skipped
    and repeated items are looked up once. The whole benchmark is one index, which the
    driver and every Python worker hold (about 2 KB for an item of 50 words): a
    shingle's weight depends on all items that have it.
    """
    return _search(text, [tuple(r) for r in benchmark.select("item_id", "text").dropna().distinct().collect()], least)


def _search(text: Column, items: list[tuple[int, str]], least: float) -> Column:
    index: list[ItemIndex] = []

    @F.pandas_udf(HIT)
    def of(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(items, least=least))
        names = ("item_id", "similarity", "first_word", "last_word")
        return pd.Series([[dict(zip(names, hit)) for hit in hits] for hits in index[0].search(texts)], dtype=object)

    return of(text)


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each benchmark item in each document that holds it.

    Returns ``doc_id, item_id, similarity, first_word, last_word``: the best
    matching run of words, counted from 0. Documents without any item, null
    and empty texts have no row; a repeated document row has its rows again.
    Either table may be empty.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", F.explode(item_hits(text_of(docs), benchmark, least)).alias("hit")).select("doc_id", "hit.*")


def without_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns as given."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), item_hits(text_of(docs), benchmark, least).alias("hits"))
    return rows.filter(F.size("hits") == 0).select("row.*")
