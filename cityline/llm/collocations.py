"""Phrase collocations: runs of words that stand together more often than chance explains.

Phrases are counted by the word runs that start at each place, cut off after ``max_words``: the
count of a phrase is the sum over all runs that begin with it. Each task counts runs in a HAT-trie: a
shallow trie of word numbers over hash containers, which burst into a further trie level when they
grow. When the trie is full, its largest subtrees are spilled as sorted runs. Spark deals the spilled
runs out by their first two words and merges them, and one walk through the merged runs sums up all
phrases.

A phrase can't be frequent if one of its words or pairs of neighbours isn't. Both are counted first,
pairs by hash, and bit fields of bounded size tell which may be frequent; runs end at all others. In
a corpus with more frequent words and pairs than the fields can tell apart, fewer runs are cut short
and the results stay the same.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityline.llm.anchors import mixed
from cityline.llm.common import read_table, small_batches, stored, utf8

#: Tabs part words like spaces; a full stop stands for every mark that parts phrases.
PLAIN = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" .........")
FIELD_BITS = 1 << 20
#: Pairs are counted in this many slots, which are handed on in blocks.
PAIR_BITS, BLOCK_SLOTS = 24, 1 << 16
WORD_BITS = 20
#: Entries at which a container bursts, a trie spills, and a word count is handed on.
BURST_ENTRIES, SPILL_ENTRIES, COUNTED_WORDS = 1 << 13, 1 << 20, 1 << 19
#: Parts words in spilled runs and sorts before any letter of a word, see ``spelled``.
GAP = "\0"


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only), and a full stop wherever no phrase can go on."""
    return text.lower().translate(PLAIN).replace(b".", b" . ").split()


def spelled(word: bytes) -> str:
    """A word without ``GAP`` characters, such that words keep their order."""
    return word.decode("utf-8", "replace").replace("\1", "\1\2").replace("\0", "\1\1")


class HatTrie:
    """Counts runs of word numbers: a trie node per first word, with hash containers that burst by the second word."""

    def __init__(self, max_words: int):
        self.max_words, self.nodes, self.size = max_words, {}, 0

    def add(self, numbers: np.ndarray, goes_on: np.ndarray) -> None:
        """Count the runs that start at each place of a text, given as word numbers and whether a run goes on after each."""
        wide, goes_on = (np.concatenate([x, np.zeros(self.max_words, x.dtype)]) for x in (numbers, goes_on))
        first = np.flatnonzero(goes_on)
        if not len(first):
            return
        first = first[np.argsort(wide[first] << WORD_BITS | wide[first + 1], kind="stable")]
        going, tail = np.ones(len(first), bool), np.zeros(len(first), np.int64)
        for k in range(2, self.max_words):
            going &= goes_on[first + k - 1]
            tail = tail << WORD_BITS | wide[first + k] * going
        one, two, tails = wide[first], wide[first + 1], tail.tolist()
        shift = WORD_BITS * (self.max_words - 2)
        runs = [a << shift | b for a, b in zip(two.tolist(), tails, strict=True)]
        cuts = [0, *(np.flatnonzero(one[1:] != one[:-1]) + 1).tolist(), len(one)]
        for a, b, word in zip(cuts, cuts[1:], one[cuts[:-1]].tolist(), strict=False):
            node = self.nodes.get(word)
            if node is None:
                node = self.nodes[word] = Counter()
            if isinstance(node, Counter):
                self.size -= len(node)
                node.update(runs[a:b])
                self.size += len(node)
                if len(node) > BURST_ENTRIES:
                    self.nodes[word] = self._burst(node, shift)
                continue
            inner = [a, *(np.flatnonzero(two[a + 1:b] != two[a:b - 1]) + a + 1).tolist(), b]
            for c, d, second in zip(inner, inner[1:], two[inner[:-1]].tolist(), strict=False):
                leaf = node.setdefault(second, Counter())
                self.size -= len(leaf)
                leaf.update(tails[c:d])
                self.size += len(leaf)

    @staticmethod
    def _burst(container: Counter, shift: int) -> dict[int, Counter]:
        node: dict[int, Counter] = {}
        for run, n in container.items():
            node.setdefault(run >> shift, Counter())[run & (1 << shift) - 1] = n
        return node

    def spill(self, entries_left: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Take out whole subtrees, largest first, as (first word, sorted runs of what follows with their counts)."""
        entries = lambda node: len(node) if isinstance(node, Counter) else sum(map(len, node.values()))
        shift = WORD_BITS * (self.max_words - 2)
        for _, word in sorted(((entries(node), word) for word, node in self.nodes.items()), reverse=True):
            if self.size <= entries_left:
                break
            node = self.nodes.pop(word)
            self.size -= entries(node)
            if not isinstance(node, Counter):
                node = {second << shift | run: n for second, leaf in node.items() for run, n in leaf.items()}
            yield word, sorted(node.items())


class FrequentWords(dict):
    """Numbers for words that the bit field lets pass; all others are 0."""

    def __init__(self, field: np.ndarray):
        super().__init__()
        self.field, self.names, self.codes = field, [""], [0]

    def __missing__(self, word: bytes) -> int:
        if word == b"." or not self.field[zlib.crc32(word) % FIELD_BITS]:
            return 0
        self.names.append(spelled(word))
        self.codes.append(xxhash.xxh64_intdigest(word))
        self[word] = len(self.names) - 1
        return self[word]

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' words as numbers, the places followed by another word, and the slots of these pairs."""
        numbers = np.fromiter((n for text in texts for n in (*map(self.__getitem__, tokens(text)), 0)), np.int64)
        first = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        codes = np.array(self.codes, np.uint64)[numbers]
        return numbers, first, (mixed(codes[first] * np.uint64(0x9E3779B97F4A7C15) + codes[first + 1]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}

        def handed_on() -> Iterator[pd.DataFrame]:
            for lang, counts in found.items():
                counts.pop(b".", None)
                if counts:
                    phrases = [w.decode("utf-8", "replace") for w in counts]
                    yield pd.DataFrame({"lang": lang, "phrase": phrases, "n": list(counts.values())})
            found.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found.setdefault(lang, Counter()).update(tokens(text))
                if sum(map(len, found.values())) > COUNTED_WORDS:
                    yield from handed_on()
        yield from handed_on()

    return texts.mapInPandas(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_pairs(texts: DataFrame, known: Broadcast, least: int) -> np.ndarray:
    """A bit for each slot of pairs that come ``least`` times or more together."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, slots = FrequentWords(np.unpackbits(known.value)), np.zeros(1 << PAIR_BITS, np.int32)
        for batch in batches:
            for held in small_batches(batch["text"]):
                np.add.at(slots, numbers.read(held)[2], 1)
                if len(numbers) > COUNTED_WORDS:
                    numbers = FrequentWords(numbers.field)
        blocks = slots.reshape(-1, BLOCK_SLOTS)
        for block in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pd.DataFrame({"block": [block], "slots": [zlib.compress(blocks[block].tobytes(), 1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slots in zip(batch["block"].tolist(), batch["slots"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(zlib.decompress(slots), np.int32).astype(np.int64)
        for block, total in sums.items():
            yield pd.DataFrame({"block": [block], "slots": [np.packbits(total >= least).tobytes()]})

    field = np.zeros((1 << PAIR_BITS) // 8, np.uint8).reshape(-1, BLOCK_SLOTS // 8)
    parts = texts.mapInPandas(count, "block int, slots binary").repartition("block").mapInPandas(add, "block int, slots binary")
    for block, bits in parts.toLocalIterator():
        field[block] = np.frombuffer(bits, np.uint8)
    return field.ravel()


def count_phrases(texts: DataFrame, words: DataFrame, least: int, max_words: int) -> DataFrame:
    """(lang, phrase, n) of every phrase of two words or more with at least ``least`` places; ``words`` are the frequent ones."""
    field = np.zeros(FIELD_BITS, bool)
    field[words.select((F.crc32(F.col("phrase").cast("binary")) % FIELD_BITS).alias("bit")).distinct().toPandas()["bit"]] = True
    context = texts.sparkSession.sparkContext
    known = context.broadcast(np.packbits(field))
    pairs = context.broadcast(frequent_pairs(texts, known, least))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, frequent = FrequentWords(np.unpackbits(known.value)), np.unpackbits(pairs.value).astype(bool)
        tries: dict[str, HatTrie] = {}

        def spilled(entries_left: int) -> Iterator[pd.DataFrame]:
            names, low = numbers.names, (1 << WORD_BITS) - 1
            shifts = [WORD_BITS * k for k in range(max_words - 2, -1, -1)]
            for lang, trie in tries.items():
                phrases, counts = [], []
                for word, runs in trie.spill(entries_left):
                    for run, n in runs:
                        phrases.append(GAP.join([names[word], *[names[run >> s & low] for s in shifts if run >> s & low]]))
                        counts.append(n)
                    if len(phrases) > 50_000:
                        yield pd.DataFrame({"lang": lang, "phrase": phrases, "n": counts})
                        phrases, counts = [], []
                if phrases:
                    yield pd.DataFrame({"lang": lang, "phrase": phrases, "n": counts})

        for batch in batches:
            for lang, part in batch.groupby("lang", sort=False):
                trie = tries.setdefault(lang, HatTrie(max_words))
                for held in small_batches(part["text"]):
                    found, first, slots = numbers.read(held)
                    goes_on = np.zeros(len(found), bool)
                    goes_on[first] = frequent[slots]
                    trie.add(found, goes_on)
                    if sum(t.size for t in tries.values()) > SPILL_ENTRIES:
                        yield from spilled(SPILL_ENTRIES // 2 // len(tries))
                    if len(numbers.names) > (1 << WORD_BITS) - (1 << 19):
                        yield from spilled(0)
                        numbers = FrequentWords(numbers.field)
        yield from spilled(0)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path: list[str] = []
        counts: list[int] = []
        now, out = None, []

        def close(depth: int) -> None:
            while len(path) > depth:
                n = counts.pop()
                if n >= least and len(path) > 1:
                    out.append((now, " ".join(path), n))
                path.pop()
                if counts:
                    counts[-1] += n

        for batch in batches:
            for lang, phrase, n in zip(batch["lang"].tolist(), batch["phrase"].tolist(), batch["n"].tolist(), strict=True):
                words = phrase.split(GAP)
                same = 0
                if lang == now:
                    for a, b in zip(words, path, strict=False):
                        if a != b:
                            break
                        same += 1
                close(same)
                now = lang
                path += words[same:]
                counts += [0] * (len(words) - same)
                counts[-1] += n
            yield pd.DataFrame(out, columns=["lang", "phrase", "n"])
            out.clear()
        close(0)
        yield pd.DataFrame(out, columns=["lang", "phrase", "n"])

    runs = texts.mapInPandas(count, "lang string, phrase string, n long")
    merged = (runs.withColumn("start", F.xxhash64("lang", F.substring_index("phrase", GAP, 2))).repartition("start")
              .sortWithinPartitions("lang", "phrase").select("lang", "phrase", "n").mapInPandas(merge, "lang string, phrase string, n long"))
    return merged.withColumn("phrase", F.replace(F.replace("phrase", F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1")))


def rank_collocations(phrases: DataFrame, totals: DataFrame, best: int, absorbed_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of each language. ``phrases`` has all frequent ones, single words included."""
    words = F.split("phrase", " ")
    longer = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")
    cuts = (longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))))
            .withColumn("right", F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.col("size")))))
    first, rest = (phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)) for side, count in (("left", "l"), ("right", "r")))
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(CAST(1000 AS DECIMAL(4)) * CAST(a AS DECIMAL(17)) * CAST(n AS DECIMAL(17))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    scored = (cuts.join(first, ["lang", "left"]).join(rest, ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), at -> concat_ws(' ', slice(words, at, n)))))")
    around = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, max_words: int = 5, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two to ``max_words`` words in every language.

    A phrase has ``least`` places (``a``) or more and doesn't reach over ``.,;:!?`` or a line's end. It is
    cut where the parts, with ``l`` and ``r`` places, explain it best; the score is a thousand times how
    often it stands per place that chance would give it among ``n`` words. Phrases that never stand
    outside a longer one are left out. Rows without a language count as ``und``; null texts are empty,
    and repeated rows count repeatedly. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), utf8(text).alias("text"))
    every = stored(count_words(texts))
    totals, words = every.groupBy("lang").agg(F.sum("n").alias("n")), every.where(F.col("n") >= least)
    return rank_collocations(stored(words.unionByName(count_phrases(texts, words, least, max_words))), totals, best)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
