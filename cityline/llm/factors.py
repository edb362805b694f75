"""Remove passages that stood earlier in the corpus, by relative Lempel-Ziv parsing.

A document is read as factors copied from reference blocks. A block gathers, for a share of all
anchors (see ``anchors``), every stretch of words around them, indexed by its runs of ``window``
words. Each stretch is parsed greedily against its block: the run at hand is looked up, and if it
stood earlier, the factor is carried on as far as both agree. Parsing resumes with the first run
that reaches over the factor's end, so that no copied run across a boundary is missed. All equal
runs have equal anchors and so meet in one block; the parts of a document that no block shares
are not sent anywhere.

An anchor whose stretches differ in very many ways (the edge of a passage that many documents
quote) is not parsed in one task. Its runs are dealt out by their own hashes, and the earliest of
each is found by counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.anchors import anchors, mixed, powers, prefix_hashes, span_hashes
from cityline.llm.common import read_table, stored, utf8, whole_groups
from cityline.llm.suffixes import SYMBOLS

CORE_WORDS = 6
#: Distinct stretches up to which an anchor is parsed in one task.
PARSED_STRETCHES = 20_000
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]])))
    return mixed(span_hashes(prefix_hashes(SYMBOLS[data]), edge[::2], edge[1::2]) + (edge[1::2] - edge[::2]).astype(np.uint64))


def copied_runs(stretches: list[np.ndarray], place: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """(stretch, first, end) of the runs that stood earlier; ``place`` orders the stretches' first words.

    The rows of ``place`` are (document, tie, position). A stretch is parsed against all in the block.
    """
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    words = np.concatenate(stretches)
    prefixes, inverse = prefix_hashes(words), powers(len(words))[1]
    begin = np.cumsum(sizes) - sizes
    n_runs = sizes - window + 1
    row = np.repeat(np.arange(len(sizes)), n_runs)
    step = np.arange(n_runs.sum()) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    at = begin[row] + step
    codes = mixed((prefixes[at + window] - prefixes[at]) * inverse[at])
    # The index: the earliest place of every run.
    order = np.lexsort((place[row, 2] + step, place[row, 1], place[row, 0], codes))
    new = np.concatenate([[True], codes[order][1:] != codes[order][:-1]])
    earliest = np.empty(len(codes), np.int64)
    earliest[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    same_place = lambda a, b: ((place[row[a], 0] == place[row[b], 0]) & (place[row[a], 1] == place[row[b], 1])
                               & (place[row[a], 2] + step[a] == place[row[b], 2] + step[b]))
    first_run = np.cumsum(n_runs) - n_runs
    found, now = [], first_run[n_runs > 0]
    while now.size:
        source = earliest[now]
        copied = ~same_place(now, source)
        # How far the factor goes, by binary search over prefix hashes.
        a, b = at[now], at[source]
        low = np.full(len(now), window)
        high = np.minimum(begin[row[now]] + sizes[row[now]] - a, begin[row[source]] + sizes[row[source]] - b)
        for _ in range(int(sizes.max()).bit_length()):
            middle = (low + high + 1) // 2
            same = (prefixes[a + middle] - prefixes[a]) * inverse[a] == (prefixes[b + middle] - prefixes[b]) * inverse[b]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        runs = np.where(copied, low - window + 1, 1)
        found += zip(row[now][copied].tolist(), step[now][copied].tolist(), (step[now] + runs)[copied].tolist(), strict=True)
        after = now + runs
        now = after[after < first_run[row[now]] + n_runs[row[now]]]
    return found


def earlier_runs(docs: DataFrame, window: int) -> DataFrame:
    """(doc, tie, first, end): starts of runs of words that stood earlier, as ranges.

    ``docs`` has ``doc`` (long), ``tie`` (long, orders documents of one id) and ``text`` as bytes.
    Rows equal in ``doc`` and ``tie`` are one document.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for text in batch["text"]:
                first, last, _, core, context = anchors(word_codes(text), window, CORE_WORDS)
                parts.append((core.view(np.int64), context.view(np.int64), first, last - first + 1))
            n = [len(p[0]) for p in parts]
            yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), n), "tie": np.repeat(batch["tie"].to_numpy(), n)} | {
                c: np.concatenate(x) for c, x in zip(("core", "context", "first", "n"), zip(*parts, strict=True), strict=True)})

    place = F.struct("doc", "tie", "first", "n")
    # Most cores occur once. They are counted on their own, and only places of the others are moved.
    places = docs.mapInPandas(find, "doc long, tie long, core long, context long, first int, n short")
    repeated = stored(places.groupBy("core").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("core"))
    found = stored(places.join(repeated, "core", "left_semi"))
    contexts = found.groupBy("core", "context").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    cores = contexts.groupBy("core").agg(F.count(F.lit(1)).alias("variants"), F.max(F.col("one") != F.col("other")).alias("again"))
    contexts = stored(contexts.join(cores.where("variants > 1 OR again"), "core").select("core", "context", "one", (F.col("one") != F.col("other")).alias("again"), "variants"))

    # Equal stretches: all but the earliest are copies.
    again = contexts.where("again").select("context", F.col("core").alias("c"), "one")
    whole = (found.join(again, (found["core"] == F.col("c")) & (found["context"] == again["context"])).where(place != F.col("one"))
             .select("doc", "tie", "first", (F.col("first") + F.col("n")).alias("end")))

    def with_cuts(chosen: Column) -> DataFrame:
        """Documents with those of their stretches that are the earliest of their kind, for the chosen anchors."""
        wanted = (contexts.where(chosen).groupBy(F.col("one.doc").alias("doc"), F.col("one.tie").alias("tie"))
                  .agg(F.collect_list(F.struct("one.first", "one.n", "core")).alias("cuts")))
        return docs.dropDuplicates(["doc", "tie"]).join(wanted, ["doc", "tie"]).select("doc", "tie", "text", "cuts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, tie, text, cuts in zip(batch["doc"], batch["tie"], batch["text"], batch["cuts"], strict=True):
                words = word_codes(text)
                rows += [(doc, tie, c["first"], c["core"], words[c["first"]:c["first"] + c["n"] + window - 1].tobytes()) for c in cuts]
            yield pd.DataFrame(rows, columns=["doc", "tie", "first", "core", "words"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["core"]):
            place = frame[["doc", "tie", "first"]].to_numpy(np.int64)
            runs = np.array(copied_runs([np.frombuffer(w, np.uint64) for w in frame["words"]], place, window), np.int64).reshape(-1, 3)
            own = place[runs[:, 0]]
            yield pd.DataFrame({"doc": own[:, 0], "tie": own[:, 1], "first": own[:, 2] + runs[:, 1], "end": own[:, 2] + runs[:, 2]})

    parsed = (with_cuts((F.col("variants") > 1) & (F.col("variants") <= PARSED_STRETCHES))
              .mapInPandas(cut, "doc long, tie long, first int, core long, words binary")
              .repartition("core").sortWithinPartitions("core").mapInPandas(parse, "doc long, tie long, first int, end int"))
    found_runs = whole.unionByName(parsed)
    many = F.col("variants") > PARSED_STRETCHES
    if not contexts.where(many).limit(1).count():
        return found_runs

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, runs = [], []
            for text, cuts in zip(batch["text"], batch["cuts"], strict=True):
                at = np.concatenate([np.arange(c["first"], c["first"] + c["n"]) for c in cuts])
                starts.append(at)
                runs.append(mixed(span_hashes(prefix_hashes(word_codes(text)), at, at + window)).view(np.int64))
            if starts:
                n = [len(at) for at in starts]
                yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), n), "tie": np.repeat(batch["tie"].to_numpy(), n),
                                    "first": np.concatenate(starts), "run": np.concatenate(runs)})

    dealt = stored(with_cuts(many).mapInPandas(spell, "doc long, tie long, first int, run long"))
    start = F.struct("doc", "tie", "first")
    common = dealt.groupBy("run").agg(F.count(F.lit(1)).alias("times"), F.min(start).alias("least")).where("times > 1").select("run", "least")
    counted = dealt.join(common, "run").where(start != F.col("least")).select("doc", "tie", "first", (F.col("first") + 1).alias("end"))
    return found_runs.unionByName(counted)


def _identity(doc_id: str, text: str) -> list[Column]:
    """Documents in order of id, null last; a hash of the text parts documents of one id."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(utf8(text)).alias("tie")]


def remove_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every row of ``docs``.

    Each word under a run of ``window`` words that also starts earlier is removed: in a document
    of smaller id, or before in the same one. Runs are judged on the input. Null texts have no
    words. Ids must be integers; rows with equal id and text are one document and get the same
    result, and of other rows with one id, the one with the lesser hash of its text is earlier.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), *_identity(doc_id, text), utf8(text).alias("text"))
    spans = stored(earlier_runs(rows.select("doc", "tie", "text"), window).distinct().groupBy("doc", "tie")
                   .agg(F.collect_list(F.struct("first", "end")).alias("spans")))

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            out = []
            for t, s in zip(texts, found, strict=True):
                words, at, kept = t.split(), 0, []
                for first, end in sorted((x["first"], x["end"]) for x in s) if s is not None else ():
                    kept += words[at:first]
                    at = max(at, end + window - 1)
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256"])

    return rows.join(spans, ["doc", "tie"], "left").select("doc_id", digest("text", "spans").alias("d")).select("doc_id", "d.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of 20 words that stood earlier, removed from all documents."""
    return remove_copies(read_table(spark, tables_dir, "documents"))
