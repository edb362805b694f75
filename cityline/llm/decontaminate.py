"""Benchmark decontamination: find training passages that hold test items.

Every passage of every document is a BM25 query against an inverted index of the test items.
Scores are divided by the score of the item's own text, so 1 means that all its terms are there
and one threshold fits all items. Block-max WAND finds all items above it: items lie in blocks,
each term has its greatest impact per block, and only blocks whose sum of those can reach the
threshold are read. Most passages are settled before that, because their rare terms alone show
that no item can score enough. An item counts as leaked if the passage also holds nearly all of the
five-word runs of its question and of its answer.

The items are a stated query set that does not grow with the corpus. They are indexed in groups
of bounded size; a pass over the documents holds up to ``PASS_GROUPS`` of them against each text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import free_name, read_table, utf8

#: Items of one index, and of one of its blocks.
GROUP_ITEMS, BLOCK_ITEMS = 1024, 16
#: Indexes that one pass over the documents uses, at some 10 MB each in a worker.
PASS_GROUPS = 16
#: Stretches of a text whose scores are held at a time.
STRETCHES = 512
#: Items up to this many words share an index; beyond, an index holds lengths within a factor of two.
SHORT_ITEM = 64
#: Terms in at most this share of an index's items count as rare.
RARE_SHARE = 0.02
K1, B = 1.2, 0.75
MIN_SCORE, MIN_OVERLAP, RUN_WORDS = 0.6, 0.8, 5
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def terms(text: bytes) -> list[bytes]:
    """Words without ASCII case and punctuation."""
    return text.lower().translate(PUNCTUATION).split()


def runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    width = min(RUN_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(width)), strict=False)) if words else set()


def question_and_answer(text: bytes) -> list[set[tuple[bytes, ...]]]:
    """The word runs of an item's two parts; its last sentence is the answer, if it has more than one."""
    sentences = [x for x in text.replace(b"? ", b"?\n").replace(b". ", b".\n").split(b"\n") if terms(x)]
    parts = [b" ".join(sentences[:-1]), sentences[-1]] if len(sentences) > 1 else sentences
    return [runs(terms(x)) for x in parts]


class ItemIndex:
    """BM25 postings of a group of items, with each term's greatest impact per block."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.ids = [i for i, _ in items]
        words = [terms(t) for _, t in items]
        self.parts = [question_and_answer(t) for _, t in items]
        self.reach = max(map(len, words)) * 5 // 4 + RUN_WORDS
        counts, mean = [Counter(w) for w in words], sum(map(len, words)) / len(words)
        found_in = Counter(t for c in counts for t in c)
        self.row = {t: k for k, t in enumerate(found_in)}
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.row]
        self.block_max = np.zeros((len(self.row), -(-len(items) // BLOCK_ITEMS)), np.float32)
        for at, (c, w) in enumerate(zip(counts, words, strict=True)):
            impact = {t: math.log(1 + (len(items) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(w) / mean)) for t, n in c.items()}
            own = sum(impact.values())
            for t, x in impact.items():
                row = self.row[t]
                self.postings[row][0].append(at)
                self.postings[row][1].append(x / own)
                block = at // BLOCK_ITEMS
                self.block_max[row, block] = max(self.block_max[row, block], x / own)
        self.most = self.block_max.max(axis=1).tolist()
        # The postings of rare terms once more, as arrays; what common terms can add is one number an item.
        rare = [len(items) <= RARE_SHARE * len(self.ids) + 1 for items, _ in self.postings]
        self.lengths = np.array([len(p[0]) * r for p, r in zip(self.postings, rare, strict=True)] + [0])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.rare_items, self.rare_impacts = (np.array([x for p, r in zip(self.postings, rare, strict=True) if r for x in p[k]], kind)
                                              for k, kind in enumerate((np.int64, np.float64)))
        self.common = np.zeros(len(self.ids))
        for (items_of, impacts), r in zip(self.postings, rare, strict=True):
            if not r:
                self.common[items_of] += impacts

    def above(self, rows: list[int], least: float) -> list[int]:
        """All items that score at least ``least`` for a query of distinct terms, by block-max WAND."""
        found, cursors = [], [[self.postings[r][0][0], 0, r] for r in rows]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for item, _, r in cursors:
                bound += self.most[r]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            block = pivot // BLOCK_ITEMS
            upto = [c for c in cursors if c[0] <= pivot]
            if sum(float(self.block_max[c[2], block]) for c in upto) < least:
                # No item of this block before the next cursor can score enough.
                goal = min([(block + 1) * BLOCK_ITEMS, *(c[0] for c in cursors if c[0] > pivot)])
            elif upto[0][0] == pivot:
                if sum(self.postings[r][1][at] for _, at, r in upto) >= least:
                    found.append(pivot)
                goal = pivot + 1
            else:
                goal = pivot
            for c in upto:
                items = self.postings[c[2]][0]
                c[1] = bisect_left(items, goal, c[1])
                c[0] = items[c[1]] if c[1] < len(items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def passages(self, rows: np.ndarray, rare: np.ndarray) -> Iterator[int]:
        """Where the passages start whose terms may suffice for an item.

        ``rare`` holds the places of rare terms in order. Their scores are summed by stretch of ``reach``
        words, some stretches at a time; a passage is two stretches.
        """
        n, last = len(self.ids), max(1, len(rows) // self.reach)
        for first in range(0, last, STRETCHES):
            upto = min(first + STRETCHES, last)
            own = rare[slice(*np.searchsorted(rare, [first * self.reach, (upto + 1) * self.reach]))]
            offset, length = self.offsets[rows[own]], self.lengths[rows[own]]
            at = np.repeat(offset - np.cumsum(length) + length, length) + np.arange(length.sum())
            sums = np.bincount(np.repeat(own // self.reach - first, length) * n + self.rare_items[at], self.rare_impacts[at], (upto - first + 1) * n).reshape(-1, n)
            bounds = (sums[:-1] + sums[1:] + self.common).max(axis=1)
            yield from ((first + np.flatnonzero(bounds >= MIN_SCORE - 1e-6)) * self.reach).tolist()

    def leaked(self, words: list[bytes]) -> list[tuple[int | None, float]]:
        """Items found in a document and their overlap. Any ``reach`` words lie within one passage.

        Texts of one id are one item; each text without an id is an item of its own.
        """
        rows = np.fromiter(map(self.row.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(self.lengths[rows] > 0)
        # Without a rare term, only an item whose common terms suffice can be there.
        if not (rows >= 0).any() or not len(rare) and self.common.max() < MIN_SCORE - 1e-6:
            return []
        found: dict[tuple[bool, int], float] = {}
        for start in self.passages(rows, rare):
            own = np.unique(rows[start:start + 2 * self.reach])
            held = None
            for at in self.above(own[own >= 0].tolist(), MIN_SCORE):
                held = held if held is not None else words[start:start + 2 * self.reach]
                overlap = min(len(part & {run for run in zip(*(held[i:] for i in range(len(next(iter(part))))), strict=False)}) / len(part)
                              for part in self.parts[at])
                if overlap >= MIN_OVERLAP:
                    item = (True, at) if self.ids[at] is None else (False, self.ids[at])
                    found[item] = max(overlap, found.get(item, 0.0))
        return [(None if unnamed else i, overlap) for (unnamed, i), overlap in sorted(found.items())]


def item_groups(items: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes over all items that have a word, shortest items first, read in groups of bounded size."""
    rows = (items.select(F.col(item_id).cast("long").alias("i"), utf8(text).alias("t")).distinct()
            .orderBy(F.octet_length("t"), "i", "t"))
    group: list[tuple[int | None, bytes]] = []
    for i, t in rows.toLocalIterator():
        size = len(terms(t))
        if group and (len(group) == GROUP_ITEMS or size > max(SHORT_ITEM, 2 * len(terms(group[0][1])))):
            yield ItemIndex(group)
            group = []
        if size:
            group.append((i, bytes(t)))
    if group:
        yield ItemIndex(group)


def index_passes(items: DataFrame) -> Iterator[list[ItemIndex]]:
    """The indexes over all items, in lists for one pass over the documents each."""
    groups = item_groups(items)
    while held := list(islice(groups, PASS_GROUPS)):
        yield held


def leaked_items(text: str, indexes: list[ItemIndex], spark: SparkSession) -> Column:
    """A column with the items of some indexes that each text holds."""
    shared = spark.sparkContext.broadcast(indexes)

    def hits(text: bytes) -> list[dict]:
        words = terms(text)
        return [{"item_id": i, "overlap": x} for index in shared.value for i, x in index.leaked(words)]

    @F.pandas_udf("array<struct<item_id: long, overlap: double>>")
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([hits(t) for t in batch], dtype=object)

    return column(utf8(text))


def leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, overlap): one row for each document and each test item that it holds.

    ``items`` has ``item_id`` and ``text``; items without a word are ignored, and those without an
    id are reported with a null ``item_id``. Null and empty texts hold nothing. Repeated rows are reported as often as they come. Without items the
    result is empty.
    """
    found = [docs.select(F.col(doc_id).alias("doc_id"), F.explode(leaked_items(text, indexes, docs.sparkSession)).alias("hit"))
             .select("doc_id", "hit.item_id", "hit.overlap") for indexes in index_passes(items)]
    if not found:
        return docs.select(F.col(doc_id).alias("doc_id"), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("overlap")).limit(0)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no test item; all columns stay as they are."""
    columns = docs.columns
    for indexes in index_passes(items):
        hits = free_name(docs, "leaked_items")
        docs = docs.withColumn(hits, leaked_items(text, indexes, docs.sparkSession)).where(F.size(hits) == 0).select(*columns)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found in any document."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
