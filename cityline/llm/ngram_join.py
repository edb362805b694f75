"""Near-duplicates by shared word runs: an exact similarity join over prefix trees.

A document's set holds the hashes of its distinct word runs in ascending order, the same order
everywhere. Sets are joined in two steps:

* Every set is cut at fixed places of that order. Two similar sets differ in so few runs that some
  of their segments are equal, so only sets that share a segment are brought together. Sets that
  share several segments meet once.
* Where sets meet, they form a prefix tree. A set walks along the tree and carries its overlap with
  the path down to all sets below it. A subtree is left as soon as the runs that remain can't lift
  the overlap to the wanted similarity.

Sets that hang together by their segments meet in one place, so that each is sent there once. Where
they are too many for that, each set first meets the largest group it belongs to, which links most
near-copies. Groups whose sets have all met, or already hang together, are settled. All others are
compared in full, in blocks of bounded size. Copies share one set, so they add nothing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.anchors import mixed
from cityline.llm.common import read_table, stored, utf8, whole_groups
from cityline.llm.factors import word_codes
from cityline.operators.geo import connected_components

#: Word runs that the sets of one block hold together, about.
BLOCK_RUNS = 500_000
#: Runs of a path that are followed before sets are left behind.
EDGE_RUNS = 32


def run_set(text: bytes, words_per_run: int) -> np.ndarray:
    """Ascending hashes of a text's distinct word runs, ASCII letters lower-cased; a shorter text is one run."""
    codes = word_codes(text.lower())
    width = min(words_per_run, len(codes))
    if not width:
        return codes
    n = len(codes) - width + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(width):
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n])
    return np.unique(hashes)


@lru_cache(maxsize=16)
def size_levels(percent: int) -> list[int]:
    """The greatest set size of each level. Similar sets are on the same level or on neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return tops


def segment_keys(runs: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's segments: sets of at least ``percent`` similarity that aren't equal have one in common.

    If similar sets differ in d runs at most, two of d + 2 segments are equal. An empty segment says
    nothing as long as the other one isn't empty too, so a single empty one gets no key.
    """
    if not len(runs):
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(runs))])
    tops, keys = size_levels(percent), []
    own = bisect_left(tops, len(runs))
    for level in (own, own + 1):
        differing = 2 * tops[level] * (100 - percent) // (100 + percent)
        if not differing:
            continue
        n = differing + 2
        cuts = np.searchsorted(runs, np.arange(n + 1, dtype=np.uint64) * np.uint64((1 << 64) // n))
        cuts[-1] = len(runs)
        key = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + mixed(np.arange(n, dtype=np.uint64) + np.uint64(1 + (level << 40))))
        filled = cuts[1:] > cuts[:-1]
        keys.append(key if n - filled.sum() > 1 else key[filled])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _common_front(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    at = int(differ.argmax()) if n else 0
    return at if n and differ[at] else n


def tree_links(sets: list[np.ndarray], part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, found along the prefix tree of ``sets``.

    ``sets`` are in lexicographic order, so those below a node of the tree lie side by side. All sets
    walk down the tree together: a node hands its overlap with each of them on to its subtrees, and
    only those go along that can still be similar to something below. Sets of equal ``part`` are known
    to hang together; links within a part are left out.
    """
    part, links = part.copy(), []
    shared = np.array([0] + [_common_front(a, b) for a, b in zip(sets, sets[1:], strict=False)])
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(lengths)
    runs = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    # Where each run occurs, and each set's runs as one ascending list.
    holders, n_holders = owner[np.argsort(runs, kind="stable")], np.bincount(runs)
    first_holder = np.cumsum(n_holders) - n_holders
    places = owner * len(n_holders) + runs
    todo = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while todo:
        low, high, depth, others, overlap = todo.pop()
        # Each pair is looked at from its first set; what already hangs together needs no link.
        going = others > low
        if (part[low:high] == part[low]).all():
            going &= part[others] != part[low]
        others, overlap = others[going], overlap[going]
        branch = int(shared[low + 1:high].min()) if high - low > 1 else int(lengths[low])
        while depth < branch and len(others):
            step = min(branch, depth + EDGE_RUNS)
            path = runs[ends[low] - lengths[low] + depth:ends[low] - lengths[low] + step]
            n = n_holders[path]
            held = holders[np.repeat(first_holder[path] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            overlap = overlap + np.bincount(held, minlength=len(sets))[others]
            depth = step
            left = ends[others] - np.searchsorted(places, others * len(n_holders) + path[-1], side="right")
            going = (100 + percent) * (overlap + left) >= percent * (depth + left + lengths[others])
            others, overlap = others[going], overlap[going]
        if not len(others):
            continue
        if lengths[low] == branch:
            near = others[((100 + percent) * overlap >= percent * (branch + lengths[others])) & (part[others] != part[low])]
            parts, one_each = np.unique(part[near], return_index=True)
            links += [(low, int(p)) for p in near[one_each]]
            part[np.isin(part, parts)] = part[low]
            low += 1
        if low < high:
            cuts = [low, *(np.flatnonzero(shared[low + 1:high] == branch) + low + 1).tolist(), high]
            todo += [(x, y, branch, others, overlap) for x, y in zip(cuts, cuts[1:], strict=False)]
    return links


def _with_keys_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """All ``texts`` whose ``text_key`` is in ``wanted``, and few others, found without moving the texts.

    Each wanted key marks one of at least 16 bits a key. The bits are sent to the texts, in pages of
    4 KB. They take 16 MB at most: with more keys they let more of the other texts through.
    """
    pages = min(4096, wanted.count() // 2048 + 1)
    place = F.pmod(F.xxhash64("text_key"), F.lit(pages * 32768))
    page, bit = F.pmod(place, F.lit(pages)).alias("page"), F.floor(place / pages).alias("bit")
    marks = wanted.select(page, bit).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.select("*", page, bit).join(F.broadcast(marks), "page")
            .where(F.getbit(byte, F.pmod("bit", F.lit(8)).cast("int")) == 1).select(*texts.columns))


def _compared(cells: DataFrame, texts: DataFrame, words_per_run: int, percent: int) -> DataFrame:
    """(u, v): links between the sets of each cell. ``cells`` has segment, low, high, key, text_key and part."""
    wanted = stored(cells.groupBy("text_key", "key", "part").agg(F.collect_list(F.struct("segment", "low", "high")).alias("cells")))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part, text, own in zip(batch["key"], batch["part"], batch["text"], batch["cells"], strict=True):
                runs = run_set(text, words_per_run).astype(">u8").tobytes()
                step = max(1, (8 << 20) // len(runs))
                for at in range(0, len(own), step):
                    rows = pd.DataFrame(list(own[at:at + step]), columns=["segment", "low", "high"])
                    yield rows.assign(key=key, part=part, runs=[runs] * len(rows))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["segment", "low", "high"], 500):
            for _, cell in frame.groupby(["segment", "low", "high"], sort=False):
                keys, runs = cell["key"].to_numpy(), cell["runs"].tolist()
                order = sorted(range(len(runs)), key=runs.__getitem__)
                part = pd.factorize(cell["part"])[0][order]
                links = tree_links([np.frombuffer(runs[i], ">u8").astype(np.uint64) for i in order], part, percent)
                if links:
                    u, v = np.array(links).T
                    yield pd.DataFrame({"u": keys[order][u], "v": keys[order][v]})

    cell = ["segment", "low", "high"]
    once = _with_keys_of(wanted, texts).dropDuplicates(["text_key"])
    return (once.join(wanted, "text_key").select("key", "part", "text", "cells")
            .mapInPandas(spread, "segment long, low int, high int, key binary, part binary, runs binary")
            .repartition(*cell).sortWithinPartitions(*cell).mapInPandas(link, "u binary, v binary"))


def set_components(sets: DataFrame, texts: DataFrame, words_per_run: int, percent: int) -> DataFrame:
    """(node, label) of every linked set.

    ``sets`` has one row a set: ``key``, ``text_key`` of a text that has it, ``n`` and ``segments``.
    """
    # Short rows, moved once: most segments are in one set only. Should two sets share a hash, both are compared.
    # The join below skips null segments. There are none, but without the same filter here Spark moves the rows twice.
    members = (sets.select(F.xxhash64("key").alias("set"), F.explode("segments").alias("segment"))
               .where("segment IS NOT NULL").repartition("segment"))
    again = members.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.bit_xor("set").alias("a"), F.bit_xor(F.xxhash64("set")).alias("b"))
    # Segments shared by the same sets count once.
    again = again.where("size > 1").groupBy("a", "b", "size").agg(F.min("segment").alias("segment")).select("segment", "size")
    found = stored(members.join(again, "segment").join(sets.select("key", "text_key", "n", F.xxhash64("key").alias("set")), "set").drop("set"))
    blocks = found.groupBy("segment").agg(F.ceil(F.sum("n") / BLOCK_RUNS).cast("int").alias("blocks"))
    found = stored(found.join(blocks, "segment").withColumn("block", F.pmod(F.xxhash64("segment", "key"), "blocks").cast("int")))

    # Sets that hang together by segments meet in one place if that isn't too large, else in their largest groups.
    first = found.groupBy("segment").agg(F.min("key").alias("v"))
    shares = stored(connected_components(found.join(first, "segment").select(F.col("key").alias("u"), "v").distinct()))
    largest = found.groupBy("key", "text_key").agg(F.max("n").alias("n"), F.max(F.struct("size", "segment", "block")).alias("met")).join(
        shares, F.col("key") == F.col("node"))
    whole = largest.groupBy("label").agg(F.sum("n").alias("runs")).where(F.col("runs") <= BLOCK_RUNS).select("label", F.lit(True).alias("whole"))
    together = F.struct(F.lit(0).cast("long").alias("size"), F.xxhash64("label").alias("segment"), F.lit(-1).alias("block"))
    largest = stored(largest.join(whole, "label", "left").select("key", "text_key", F.when(F.col("whole"), together).otherwise(F.col("met")).alias("met")))
    near = stored(_compared(largest.select("met.segment", F.col("met.block").alias("low"), F.col("met.block").alias("high"), "key",
                                           "text_key", F.col("key").alias("part")), texts, words_per_run, percent))
    labels = connected_components(near)

    # A group is settled if its sets have all met in one place, or hang together.
    parts = stored(found.join(largest.select("key", "met"), "key").join(labels, found["key"] == labels["node"], "left")
                   .select(found["*"], "met", F.coalesce("label", found["key"]).alias("part")))
    apart = (parts.groupBy("segment").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.min("met").alias("one"), F.max("met").alias("other"))
             .where("least < most AND one < other").select("segment"))
    # Each pair of blocks is one cell.
    cells = (parts.join(apart, "segment").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("segment", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key", "text_key", "part"))
    return connected_components(stored(near.unionByName(_compared(cells, texts, words_per_run, percent))))


def linked_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_run: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Documents are linked if their sets of ``words_per_run``-word runs share at least ``percent`` in a
    hundred of all runs in either. ``component_id`` is the least id that links lead to, the row's own
    included; null ids count only where there is no other. Texts without a word, null ones too, have
    an empty set and are linked with nothing. Repeated rows come as often as they are there; an empty
    table gives an empty result.
    """
    @F.pandas_udf("n long, key binary, segments array<long>")
    def coded(found: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in found:
            sets = [run_set(t, words_per_run) for t in batch]
            yield pd.DataFrame({"n": [len(s) for s in sets], "key": [_set_key(s) for s in sets],
                                "segments": [segment_keys(s, percent).view(np.int64) for s in sets]})

    texts = docs.select(F.unhex(F.md5(utf8(text))).alias("text_key"), utf8(text).alias("text"))
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(utf8(text))).alias("text_key"), coded(utf8(text)).alias("set"))
                  .select("doc_id", "text_key", "set.*"))
    filled = rows.where("n > 0")
    sets = stored(filled.where(F.size("segments") > 0).dropDuplicates(["key"]).select("key", "text_key", "n", "segments"))
    labels = set_components(sets, texts, words_per_run, percent)
    least = filled.groupBy("key").agg(F.min("doc_id").alias("least"))
    named = least.join(labels, least["key"] == labels["node"], "left").select("key", "least", F.coalesce("label", "key").alias("label"))
    component = named.groupBy("label").agg(F.min("least").alias("component_id"))
    by_key = named.join(component, "label").select("key", "component_id")
    return (rows.select("doc_id", F.col("n").alias("n_shingles"), "key").join(by_key, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _set_key(runs: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([mixed(runs).sum(dtype=np.uint64), mixed(runs ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return linked_documents(read_table(spark, tables_dir, "documents"), words_per_run=3, percent=90)
