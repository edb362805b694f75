"""Ranked lexical search: the best documents for every item of a query set, without scoring all of them.

A document is a vector of impacts, one for each query term that it holds, and a score is the inner
product with an item's term weights. Documents are taken in buckets of similar length, longest
first. By the Cauchy-Schwarz inequality no document can score more than the product of both lengths,
so an item is done as soon as that falls below its least wanted score. Inside a bucket, an item's
heaviest terms are looked at one by one, and only the rest is bounded by lengths. What survives is
scored exactly, in integers. Every task keeps its own best documents, and these few are ranked together.

The items are a stated query set. They are read in passes of bounded size, each over all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityline.llm.common import read_table, stored, utf8

#: Item text of one pass over the documents, in bytes, and items searched together.
PASS_BYTES, GROUP_ITEMS = 16 << 20, 256
#: Terms of an item that are looked at one by one, and cells of a bucket's table of documents by terms.
HEAVY_TERMS, BUCKET_CELLS = 6, 1 << 20
#: Letters, digits and all bytes of other characters make up terms. Only A-Z change.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: BM25's saturation and length normalisation, in thousandths and hundredths.
SATURATION, LENGTH_SHARE = 800, 90
IMPACT = 1_000_000_000
#: Stands for a null id, which comes last among equal scores.
NO_ID = (1 << 63) - 1


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, found_in: int) -> int:
    """Weight of a term that ``found_in`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in + 1)))


def impacts(count: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each term adds to a score per unit of weight; ``length`` is its document's number of terms."""
    relative = 100 - LENGTH_SHARE + LENGTH_SHARE * documents * length // max(total, 1)
    return IMPACT * count // (1000 * count + SATURATION * relative // 100)


@dataclass
class ItemGroup:
    """Items that are searched together, with the columns of their terms."""

    items: list[int]
    terms: list[np.ndarray]
    weight: np.ndarray
    column: np.ndarray = field(init=False)

    def __post_init__(self):
        used = np.unique(np.concatenate(self.terms))
        self.column = np.full(len(self.weight), -1, np.int32)
        self.column[used] = np.arange(len(used))
        # The last column stays empty and fills up short lists.
        self.width = len(used) + 1
        self.weight = np.append(self.weight[used], 0)
        ranked = [self.column[t][np.argsort(-self.weight[self.column[t]], kind="stable")] for t in self.terms]
        self.terms = ranked
        self.heavy = np.full((len(ranked), HEAVY_TERMS), self.width - 1)
        for row, t in zip(self.heavy, ranked, strict=True):
            row[:len(t)] = t[:HEAVY_TERMS]
        self.length = np.sqrt([self.weight[t].sum() for t in ranked])
        self.rest = np.sqrt([self.weight[t[HEAVY_TERMS:]].sum() for t in ranked])


class BestDocuments:
    """The best documents of each item so far, and the score that another one needs."""

    def __init__(self, group: ItemGroup, best: int):
        self.group, self.best = group, best
        self.least = np.ones(len(group.items), np.int64)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in group.items]

    def search(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Look through documents given as (row, term, impact); ``ids`` orders equal scores."""
        group = self.group
        column = group.column[term]
        row, column, impact = row[column >= 0], column[column >= 0], impact[column >= 0]
        root = np.sqrt(group.weight)
        length = np.sqrt(np.bincount(row, (impact * root[column]) ** 2, len(ids)))
        order = np.argsort(-length, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by_place = np.argsort(place[row], kind="stable")
        row, column, impact = place[row][by_place], column[by_place], impact[by_place]
        length, ids = length[order], ids[order]
        size = max(16, BUCKET_CELLS // group.width)
        active = np.arange(len(group.items))
        for first in range(0, len(ids), size):
            # Rounding is allowed for, so that no document is lost to it.
            active = active[group.length[active] * length[first] * (1 + 1e-9) >= self.least[active]]
            if not len(active):
                break
            last = min(first + size, len(ids))
            own = slice(*np.searchsorted(row, [first, last]))
            table = np.zeros((last - first, group.width), np.int64)
            table[row[own] - first, column[own]] = impact[own]
            bound, rest = np.zeros((2, last - first, len(active)))
            rest += (length[first:last] ** 2)[:, None]
            for k in range(HEAVY_TERMS):
                at = group.heavy[active, k]
                seen = table[:, at] * root[at]
                bound += seen * root[at]
                rest -= seen ** 2
            bound += group.rest[active] * np.sqrt(np.maximum(rest, 0) + 1e-9 * length[first] ** 2)
            survives = bound * (1 + 1e-9) >= self.least[active]
            for k in np.flatnonzero(survives.any(axis=0)).tolist():
                rows = np.flatnonzero(survives[:, k])
                own_terms = group.terms[active[k]]
                self._keep(active[k], ids[first + rows], table[np.ix_(rows, own_terms)] @ group.weight[own_terms])

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least[item]
        if not enough.any():
            return
        ids, scores = (np.concatenate([old, new[enough]]) for old, new in zip(self.found[item], (ids, scores), strict=True))
        order = np.lexsort((ids, -scores))[:self.best]
        self.found[item] = ids[order], scores[order]
        if len(order) == self.best:
            self.least[item] = scores[order[-1]]


def item_passes(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items with their distinct terms, in lists of about ``PASS_BYTES`` of text; equal rows are one item."""
    held, size = [], 0
    for i, t in items.select(F.col(item_id), utf8(text)).distinct().toLocalIterator():
        if held and size + len(t) > PASS_BYTES:
            yield held
            held, size = [], 0
        held.append((i, list(dict.fromkeys(terms(bytes(t))))))
        size += len(t)
    if held:
        yield held


def _ranked(docs: DataFrame, items: list[tuple[object, list[bytes]]], best: int) -> DataFrame:
    """(item, rank, doc_id, score) for the items of one pass, numbered from 0. ``docs`` has ``doc_id`` and ``text`` as bytes."""
    spark = docs.sparkSession
    rows = {t: k for k, t in enumerate(dict.fromkeys(t for _, own in items for t in own))}
    vocabulary = spark.sparkContext.broadcast(rows)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def vector(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in texts:
            out = []
            for text in batch:
                words = terms(text)
                counted = Counter(map(known.get, words))
                counted.pop(None, None)
                out.append((len(words), list(counted), list(counted.values())))
            yield pd.DataFrame(out, columns=["n", "terms", "counts"])

    vectors = stored(docs.select("doc_id", vector("text").alias("v")).select("doc_id", "v.*").where("n > 0"))
    documents, total = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    weight = np.full(len(rows), term_weight(documents, 0), np.int64)
    weight[found_in["term"]] = [term_weight(documents, n) for n in found_in["count"]]
    named = [(k, np.array([rows[t] for t in own])) for k, (_, own) in enumerate(items) if own]
    groups = spark.sparkContext.broadcast([ItemGroup(*map(list, zip(*named[at:at + GROUP_ITEMS], strict=True)), weight)
                                           for at in range(0, len(named), GROUP_ITEMS)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [BestDocuments(group, best) for group in groups.value]
        for batch in batches:
            n = batch["terms"].map(len).to_numpy()
            row = np.repeat(np.arange(len(batch)), n)
            term, count = (np.concatenate(batch[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
            impact = impacts(count, batch["n"].to_numpy()[row], documents, total)
            for group in kept:
                group.search(batch["doc_id"].to_numpy(), row, term, impact)
        for group in kept:
            for item, (ids, scores) in zip(group.group.items, group.found, strict=True):
                if len(ids):
                    yield pd.DataFrame({"item": item, "doc_id": ids, "score": scores})

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (vectors.where(F.size("terms") > 0).mapInPandas(search, "item int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))


def best_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", best: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of every item by BM25 in integers.

    Equal scores are ranked by ascending id, null last; repeated rows are ranked one by one. Null
    texts have no terms. Items without terms, or whose terms no document holds, have no rows, and so
    has an empty table on either side. Items that are equal in id and text count once. Ids of
    documents must be integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), utf8(text).alias("text"))
    id_type = items.schema[item_id].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for held in item_passes(items, item_id, item_text):
        names = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(held)], f"item int, item_id {id_type}")
        result = result.unionByName(_ranked(texts, held, best).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
