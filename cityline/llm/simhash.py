"""SimHash near-duplicates: fingerprints linked within a few differing bits, as components.

A fingerprint bit is 1 if more than half of the shingle hashes have it set. Fingerprints that
differ in at most ``max_bits`` bits are linked, and links are followed transitively.

Two fingerprints within ``max_bits`` agree on all bits of enough blocks, so each linked pair
meets in at least one shard (a choice of blocks and their value). Inside a shard a vantage-point
tree finds the links: points are split by their distance from a vantage point, and the points
that the triangle inequality allows within reach of the other side visit it as guests. A shard
returns a spanning set of links, never all pairs, and equal fingerprints count as one node, so
groups of copies add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import free_name, read_table, stored, utf8, whole_groups
from cityline.operators.geo import connected_components

HASH_SEED = 42
LEAF_POINTS = 64
#: Shards are cut finer as fingerprints grow in number, to hold about this many each.
SHARD_POINTS = 256


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every run of words, ASCII letters lower-cased; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(words_per_shingle, len(words))
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist(), strict=True)),
                       np.uint64, len(starts))


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no word."""
    hashes = shingle_hashes(text, words_per_shingle)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 16384):
        bits = np.unpackbits(hashes[at:at + 16384].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 4):
    """A column with the fingerprint of every text as a signed long."""
    @F.pandas_udf("long")
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            codes = np.fromiter((fingerprint(t, words_per_shingle) for t in batch), np.uint64, len(batch))
            yield pd.Series(codes.view(np.int64))

    return column(utf8(text))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while (found != parent[found]).any():
        found = parent[found]
    return found


def near_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the graph that joins codes within ``max_bits`` bits, by a vantage-point tree."""
    parent = np.arange(len(codes))
    todo = [(parent.copy(), parent[:0])]
    while todo:
        home, guests = todo.pop()
        if len(home) > LEAF_POINTS:
            vantage = codes[home[len(home) // 2]]
            d_home, d_guests = (np.bitwise_count(codes[x] ^ vantage).astype(np.int16) for x in (home, guests))
            radius = int(np.median(d_home))
            inner = d_home <= radius
            if inner.all():
                radius = int(d_home.max()) - 1
                inner = d_home <= radius
            if inner.any() and not inner.all():
                # A pair on both sides of the radius is found where the outer point visits.
                todo.append((home[~inner], guests[d_guests > radius - max_bits]))
                todo.append((home[inner], np.concatenate([guests[d_guests <= radius + max_bits],
                                                          home[~inner & (d_home <= radius + max_bits)]])))
                continue
        everyone = np.concatenate([home, guests])
        for at in range(0, len(home), LEAF_POINTS):
            rows = home[at:at + LEAF_POINTS]
            r, c = np.nonzero(np.bitwise_count(codes[rows][:, None] ^ codes[everyone][None, :]) <= max_bits)
            a, b = rows[r], everyone[c]
            apart = _roots(parent, a) != _roots(parent, b)
            for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
                while parent[x] != x:
                    x = parent[x] = parent[parent[x]]
                while parent[y] != y:
                    y = parent[y] = parent[parent[y]]
                parent[max(x, y)] = min(x, y)
    roots = _roots(parent, np.arange(len(codes)))
    moved = np.flatnonzero(roots != np.arange(len(codes)))
    return codes[moved], codes[roots[moved]]


def shard_masks(n_codes: int, max_bits: int) -> list[int]:
    """Bit masks such that codes within ``max_bits`` bits are equal under at least one of them.

    The 64 bits are cut into blocks; leaving out any ``max_bits`` of them gives a mask. More
    blocks give longer keys, so shards keep their size as the corpus grows.
    """
    blocks = max_bits + 1
    while n_codes / 2 ** (64 * (blocks - max_bits) // blocks) > SHARD_POINTS and blocks < max_bits + 4:
        blocks += 1
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(sum(kept)) for kept in combinations(parts, blocks - max_bits)]


def code_components(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """(node, label) of every linked fingerprint in a one-column table of distinct fingerprints."""
    name = codes.columns[0]
    masks = shard_masks(codes.count(), max_bits)
    keyed = codes.select(F.col(name).alias("code"), F.posexplode(
        F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "shard"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["mask", "shard"]):
            values = frame["code"].to_numpy().view(np.uint64)
            shard, mask = frame["shard"].to_numpy(), frame["mask"].to_numpy()
            cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (mask[1:] != mask[:-1])) + 1
            bounds = [0, *cuts.tolist(), len(frame)]
            found = [near_links(values[a:b], max_bits) for a, b in zip(bounds, bounds[1:], strict=False) if b - a > 1]
            if found:
                u, v = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pd.DataFrame({"u": u, "v": v})

    edges = (keyed.repartition("mask", "shard").sortWithinPartitions("mask", "shard")
             .mapInPandas(links, "u long, v long").distinct().checkpoint())
    return connected_components(edges)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the least id in the row's component; null ids are ignored unless the
    component has no other. Null texts count as empty; texts without a word share fingerprint 0.
    Repeated rows are returned as often as they come. An empty table gives an empty result.
    """
    coded = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(docs, text, words_per_shingle).alias("code")))
    least = coded.groupBy("code").agg(F.min("doc_id").alias("least"))
    labels = code_components(least.select("code"), max_bits)
    named = (least.join(labels, least["code"] == labels["node"], "left")
             .select("code", "least", F.coalesce("label", "code").alias("label")))
    component = named.groupBy("label").agg(F.min("least").alias("component_id"))
    by_code = named.join(component, "label").select("code", "component_id")
    return coded.join(by_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the row with the least id stays.

    A null id comes last. Where several rows share the least id, the least content hash decides,
    and of rows equal in both, one stays. All columns are kept as they are.
    """
    key, more = free_name(docs, "row_key"), free_name(docs, "row_key_2")
    identity = [F.xxhash64(F.col(doc_id), F.col(text)), F.xxhash64(F.lit(1), F.col(text), F.col(doc_id))]
    coded = stored(docs.select(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), identity[0].alias("a"),
                                 identity[1].alias("b")).alias("row"),
                        fingerprints(docs, text, words_per_shingle).alias("code")))
    least = coded.groupBy("code").agg(F.min("row").alias("row"))
    labels = code_components(least.select("code"), max_bits)
    chosen = (least.join(labels, least["code"] == labels["node"], "left")
              .groupBy(F.coalesce("label", "code").alias("label")).agg(F.min("row").alias("row")))
    repeats = coded.groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    chosen = chosen.join(repeats, "row").select(F.col("row.a").alias(key), F.col("row.b").alias(more), "n").checkpoint()
    named = docs.withColumns({key: identity[0], more: identity[1]})
    once = named.join(chosen.where("n = 1"), [key, more], "left_semi")
    several = named.join(chosen.where("n > 1"), [key, more], "left_semi").dropDuplicates([key, more])
    return once.unionByName(several).select(*docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
