"""Remove long strings that occur elsewhere, by hash-compared suffix sorting.

A string of ``length`` bytes that starts at two places picks the same anchor (see ``anchors``), so
strings are only compared among the surroundings of equal anchors. Surroundings that are equal as
a whole are settled by counting. The others are sorted as suffixes that begin at the anchor, and
again, reversed, as what leads up to it. Suffixes are compared in logarithmic time: a binary
search over prefix hashes finds how far two of them agree, and the next byte decides. Neighbours'
agreement is then checked byte by byte. Two strings around an anchor are equal if they agree far
enough on both sides.

An anchor whose surroundings differ in very many ways (the edge of a passage that many documents
quote) is not sorted in one task. Its strings are dealt out by their own hashes and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.anchors import anchors, mixed, prefix_hashes, powers, span_hashes
from cityline.llm.common import free_name, read_table, stored, utf8, whole_groups

#: An anchor's core is this part of a string. Longer cores part more strings before sorting, but need more anchors.
CORE_SHARE = 4
#: Distinct surroundings up to which an anchor is sorted in one task.
SORTED_CONTEXTS = 20_000
SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


class Suffixes:
    """Suffixes of one byte string, compared by prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, lengths
        self.prefixes = prefix_hashes(SYMBOLS[data])
        self.inverse = powers(len(data))[1]

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes ``a`` and ``b`` have in common at the front."""
        at_a, at_b = self.starts[a], self.starts[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.lengths[a], self.lengths[b])
        base_a, base_b, inverse_a, inverse_b = self.prefixes[at_a], self.prefixes[at_b], self.inverse[at_a], self.inverse[at_b]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = (self.prefixes[at_a + middle] - base_a) * inverse_a == (self.prefixes[at_b + middle] - base_b) * inverse_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; an end sorts before any byte."""
        n = self.agreement(a, b)
        last = len(self.data) - 1
        inside = n < np.minimum(self.lengths[a], self.lengths[b])
        return np.where(inside, self.data[np.minimum(self.starts[a] + n, last)] < self.data[np.minimum(self.starts[b] + n, last)],
                        self.lengths[a] < self.lengths[b])

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mergesort within each run of equal ``group``: the order, and how far each agrees with the one before."""
        order = np.arange(len(group))
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        size = np.diff(edges)
        begin, end = np.repeat(edges[:-1], size), np.repeat(edges[1:], size)
        width = 1
        while width < len(group):
            middle = np.arange(width, len(group), 2 * width)
            middle = middle[group[middle - 1] == group[middle]]
            if not len(middle):
                width *= 2
                continue
            left, right = np.maximum(middle - width, begin[middle]), np.minimum(middle + width, end[middle])
            n = right - left
            at = np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())
            left, middle, right = (np.repeat(x, n) for x in (left, middle, right))
            in_left = at < middle
            # How many of the other half go before each; equal suffixes keep their order.
            low, high = np.where(in_left, middle, left), np.where(in_left, right, middle)
            other = low.copy()
            while (todo := np.flatnonzero(low < high)).size:
                probe = (low[todo] + high[todo]) // 2
                mine, theirs, first = order[at[todo]], order[probe], in_left[todo]
                less = self.before(np.where(first, theirs, mine), np.where(first, mine, theirs)) == first
                low[todo], high[todo] = np.where(less, probe + 1, low[todo]), np.where(less, high[todo], probe)
            merged = order.copy()
            merged[left + (at - np.where(in_left, left, middle)) + (low - other)] = order[at]
            order, width = merged, 2 * width
        shared = np.zeros(len(group), np.int64)
        if len(group) > 1:
            for at in range(1, len(group), 1024):
                end = min(at + 1024, len(group))
                shared[at:end] = np.where(group[at:end] == group[at - 1:end - 1], self._checked(order[at - 1:end - 1], order[at:end]), 0)
        return order, shared

    def _checked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The agreement of suffixes, compared byte by byte, so that no hash collision counts."""
        n = self.agreement(a, b)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        differ = self.data[np.repeat(self.starts[a], n) + step] != self.data[np.repeat(self.starts[b], n) + step]
        if differ.any():
            np.minimum.at(n, np.repeat(np.arange(len(n)), n)[differ], step[differ])
        return n


def repeated_strings(contexts: list[bytes], core: np.ndarray, lead: np.ndarray, count: np.ndarray, length: int,
                     rank: np.ndarray | None = None) -> np.ndarray:
    """For each context and string in it, whether the string is also in another context of the same core.

    With ``rank``, the context of least rank among those with a string is not marked for it.

    The anchor is ``lead`` bytes into its context, whose first ``count`` positions each start a
    string. Rows are sorted by ``core``. Column d of the result is the string that starts d bytes
    before the anchor.
    """
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    at = np.cumsum(sizes) - sizes + lead
    group = np.unique(core, return_inverse=True)[1]
    after, before = Suffixes(data, at, sizes - lead).sort(group), Suffixes(data[::-1], len(data) - at, lead).sort(group)
    found = np.zeros((len(contexts), length + 1), bool)
    right, left = np.empty(len(contexts), np.int64), np.empty(len(contexts), np.int64)
    for d in range(int(lead.max(initial=-1)) + 1):
        own = np.flatnonzero((d <= lead) & (d > lead - count))
        right[after[0]] = np.cumsum(after[1] < length - d)
        # Nothing before the anchor is asked for at d = 0, but groups stay apart.
        left[before[0]] = np.cumsum(before[1] < d) if d else 0
        key = right[own] * (len(contexts) + 1) + left[own]
        order = np.argsort(key) if rank is None else np.lexsort((rank[own], key))
        same = key[order][1:] == key[order][:-1]
        found[own[order[1:][same]], d] = True
        if rank is None:
            found[own[order[:-1][same]], d] = True
    return found


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, end) of every run of ones in a matrix."""
    wide = np.zeros((marks.shape[0], marks.shape[1] + 2), np.int8)
    wide[:, 1:-1] = marks
    step = np.diff(wide, axis=1)
    row, first = np.nonzero(step == 1)
    return row, first, np.nonzero(step == -1)[1]


def repeated_spans(texts: DataFrame, length: int, keep_one: bool = False) -> DataFrame:
    """(key, first, end): starts of strings of ``length`` bytes that also start elsewhere, as ranges.

    ``texts`` has ``key`` (equal for equal texts only) and ``text`` as bytes; equal texts may come
    repeatedly. With ``keep_one``, the place of a string in the text of least key is left out.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, parts = [], []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                first, last, anchor, core, context = anchors(SYMBOLS[np.frombuffer(text, np.uint8)], length, length // CORE_SHARE)
                keys += [key] * len(first)
                parts.append((core.view(np.int64), context.view(np.int64), first, last - first + 1, anchor - first))
            yield pd.DataFrame({"key": keys} | {c: np.concatenate(x) for c, x in zip(
                ("core", "context", "first", "n", "lead"), zip(*parts, strict=True), strict=True)})

    found = stored(texts.mapInPandas(find, "key binary, core long, context long, first int, n short, lead short"))
    place = F.struct("key", "first", "n", "lead")
    contexts = found.groupBy("core", "context").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("one"))
    cores = contexts.groupBy("core").agg(F.count(F.lit(1)).alias("variants"), F.sum("times").alias("all")).where("all > 1")
    contexts = stored(contexts.join(cores, "core").select("core", "context", "times", "variants", "one.*"))

    # Equal surroundings: all strings in them repeat.
    known = contexts.where("times > 1").select("core", "context", F.struct("key", "first", "n", "lead").alias("one"))
    whole = found.join(known, ["core", "context"]).where(place != F.col("one") if keep_one else F.lit(True)).select("key", "first", (F.col("first") + F.col("n")).alias("end"))

    # One of each kind is cut out of its text.
    wanted = (contexts.where("variants > 1").groupBy("key")
              .agg(F.sort_array(F.collect_list(F.struct("first", "n", "lead", "core", "variants", "times"))).alias("cuts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, c["first"], c["n"], c["lead"], c["core"], c["variants"], c["times"], text[c["first"]:c["first"] + c["n"] + length - 1])
                    for key, text, cuts in zip(batch["key"], batch["text"], batch["cuts"], strict=True) for c in cuts]
            yield pd.DataFrame(rows, columns=["key", "first", "n", "lead", "core", "variants", "times", "bytes"])

    cuts = (texts.dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "cuts")
            .mapInPandas(cut, "key binary, first int, n short, lead short, core long, variants long, times long, bytes binary"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["core"]):
            lead = frame["lead"].to_numpy().astype(np.int64)
            rank = pd.factorize(frame["key"], sort=True)[0] * (1 << 32) + frame["first"].to_numpy() if keep_one else None
            marks = repeated_strings(list(frame["bytes"]), frame["core"].to_numpy(), lead, frame["n"].to_numpy().astype(np.int64), length, rank)
            row, near, far = _ranges(marks if keep_one else marks & (frame["times"].to_numpy() == 1)[:, None])
            anchor = frame["first"].to_numpy().astype(np.int64)[row] + lead[row]
            yield pd.DataFrame({"key": frame["key"].to_numpy()[row], "first": anchor - far + 1, "end": anchor - near + 1})

    span = "key binary, first int, end int"
    cuts = stored(cuts) if contexts.where(F.col("variants") > SORTED_CONTEXTS).limit(1).count() else cuts
    sorted_out = (cuts.where(F.col("variants") <= SORTED_CONTEXTS).repartition("core").sortWithinPartitions("core")
                  .mapInPandas(compare, span))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.iloc[a:a + 256]
                n = part["n"].to_numpy().astype(np.int64)
                sizes = n + length - 1
                prefixes = prefix_hashes(SYMBOLS[np.frombuffer(b"".join(part["bytes"]), np.uint8)])
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(np.cumsum(sizes) - sizes, n) + step
                yield pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), n), "first": np.repeat(part["first"].to_numpy(), n) + step,
                                    "times": np.repeat(part["times"].to_numpy(), n),
                                    "string": mixed(span_hashes(prefixes, at, at + length)).view(np.int64)})

    dealt = cuts.where(F.col("variants") > SORTED_CONTEXTS).mapInPandas(spell, "key binary, first int, times long, string long")
    start = F.struct("key", "first")
    common = dealt.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("least")).where("n > 1")
    counted = (dealt.join(common, "string").where(start != F.col("least") if keep_one else F.col("times") == 1)
               .select("key", "first", (F.col("first") + 1).alias("end")))
    return whole.unionByName(sorted_out).unionByName(counted)


def _covered(spans: list, length: int) -> list[tuple[int, int]]:
    """The bytes under any string that starts in one of the ranges, as runs that don't touch."""
    runs: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end + length - 1)
        else:
            runs.append([first, end + length - 1])
    return [(a, b) for a, b in runs]


def _repeats_by_text(docs: DataFrame, text: str, length: int, keep_one: bool = False) -> DataFrame:
    """(key, spans) of every distinct text that holds a repeated string."""
    texts = docs.select(F.unhex(F.md5(utf8(text))).alias("key"), utf8(text).alias("text"))
    spans = repeated_spans(texts.where(F.octet_length("text") >= length), length, keep_one)
    return spans.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def _kept(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(text)], strict=True))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, with_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of ``docs``.

    Each byte under a string of ``length`` bytes that also starts anywhere else is removed. Strings
    are judged on the input and may overlap; matches never cross rows. Null texts are empty.
    Rows with equal texts repeat each other and lose all, if long enough.
    With ``with_text``, what is left of each text follows as ``text``. There, what a cut leaves of a character is dropped.
    """
    spans = _repeats_by_text(docs, text, length)

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string, cut string")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for t, s in zip(texts, found, strict=True):
                runs = _covered(s, length) if s is not None else []
                kept = _kept(t, runs) if runs else t
                rows.append((sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if runs and with_text else None))
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256", "cut"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("text"), F.unhex(F.md5(utf8(text))).alias("key"))
    left = [F.coalesce("d.cut", F.col("text").cast("string")).alias("text")] if with_text else []
    return (rows.join(spans, "key", "left")
            .select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"), digest("text", "spans").alias("d"))
            .select("doc_id", "n_bytes", "d.n_removed", "d.n_spans", "d.kept_sha256", *left))


def without_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with all but one place of each repeated string cut out of the texts.

    The place that stays is in the text of least MD5, so a passage stays in one piece. Rows with
    equal texts are treated alike. What a cut leaves of a character is dropped. Other columns stay.
    """
    spans = _repeats_by_text(docs, text, length, keep_one=True)
    key, found = free_name(docs, "text_key"), free_name(docs, "text_spans")

    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, marks in batches:
            yield pd.Series([_kept(t, _covered(s, length)).decode("utf-8", "ignore") if s is not None else None for t, s in zip(texts, marks, strict=True)], dtype=object)

    spans = spans.select(F.col("key").alias(key), F.col("spans").alias(found))
    joined = docs.withColumn(key, F.unhex(F.md5(utf8(text)))).join(spans, key, "left")
    return joined.withColumn(text, F.when(F.col(found).isNull(), F.col(text)).otherwise(cut(utf8(text), found))).select(*docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings of 400 bytes that occur more than once, removed from all documents, and the texts without them."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), with_text=True)
