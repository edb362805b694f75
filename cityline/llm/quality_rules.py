"""Quality rules: fixed limits first, then an isolation forest on the rules' statistics.

The forest isolates rows by random splits; a row that few splits set apart is an anomaly. Splits
are drawn over the range of all labelled rows, so that bad rows are isolated however many of them
are alike, and all rows labelled good are counted in the leaves. The score from which a document is
dropped is the one that best parts good from bad among all labelled rows. Statistics, scores and
verdicts cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import read_table, stored, utf8

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b"!?.,;:|"
CONTINUATION = bytes(range(0x80, 0xC0))
#: Trees, and the number of rows that each tree's counts are scaled to.
TREES, TREE_ROWS = 128, 1024
#: Scores are counted in steps of this part of 1 to find the one that parts good from bad.
SCORE_STEPS = 1 << 16
#: Dropping a good labelled row costs as much as keeping so many bad ones.
GOOD_ROW_COST = 10
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct"]


def statistics(text: bytes) -> tuple[int, ...]:
    """The counts named in ``STATISTICS`` of one text."""
    words = text.split()
    if not words:
        return (0, 0, len(text) - len(text.translate(None, SYMBOLS))) + (0,) * 6
    joined = b"".join(words)
    seen, lines, repeated = set(), 0, 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    size = lambda drop: len(joined) - len(joined.translate(None, drop))
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n_repeat = 0
    if len(words) >= 6:
        window = np.zeros(len(words) - 4, np.uint64)
        for i in range(5):
            window = (window ^ (window >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i:len(words) - 4 + i]
        order = np.argsort(window)
        ranked = window[order]
        same = ranked[1:] == ranked[:-1]
        if same.any():
            edge = np.zeros(len(words) + 1, np.int64)
            twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            edge[twice] += 1
            edge[twice + 5] -= 1
            n_repeat = int((np.cumsum(edge) > 0).sum())
    return (len(words), len(joined) - size(CONTINUATION), size(SYMBOLS), repeated, n_repeat, lines, size(UPPER), size(MARKS),
            len(set(words)))


def ratios(rows: pd.DataFrame) -> np.ndarray:
    """What the forest sees: the statistics freed from the text's length, on a scale that spreads small shares."""
    x = rows.astype("float64")
    words, lines = x["n_words"].clip(lower=1), x["n_lines"].clip(lower=1)
    return np.log(0.02 + np.column_stack([
        x["word_chars"] / words, x["n_symbols"] / words, x["n_dup_lines"] / lines, x["n_repeat_words"] / words,
        x["n_upper"] / x["word_chars"].clip(lower=1), x["n_marks"] / words]))


def _path_constant(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Complete random trees as arrays, a row a tree: split feature and value of the inner nodes, path length of the leaves."""

    def __init__(self, low: np.ndarray, high: np.ndarray, n_rows: int, seed: int = 11):
        """Splits are drawn between ``low`` and ``high`` of each feature. ``grow`` completes the trees with counts of ``n_rows`` rows."""
        random = np.random.default_rng(seed)
        self.n_rows, self.size = n_rows, min(TREE_ROWS, n_rows)
        self.depth = max(1, int(np.ceil(np.log2(max(self.size, 2)))))
        inner = 2 ** self.depth - 1
        self.feature, self.value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
        self.length = np.zeros((TREES, inner + 1))
        for tree in range(TREES):
            ranges = {0: (low, high)}
            for node in range(inner):
                low_here, high_here = ranges.pop(node)
                below, above = high_here.copy(), low_here.copy()
                open_features = np.flatnonzero(high_here > low_here)
                if len(open_features):
                    f = int(random.choice(open_features))
                    self.feature[tree, node] = f
                    self.value[tree, node] = below[f] = above[f] = random.uniform(low_here[f], high_here[f])
                ranges[2 * node + 1], ranges[2 * node + 2] = (low_here, below), (above, high_here)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row falls into."""
        every = np.arange(len(rows))
        for feature, value in zip(self.feature, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > value[node])
            yield node - len(feature)

    def count(self, rows: np.ndarray) -> np.ndarray:
        """Rows in each leaf of each tree. Counts of parts of the rows add up."""
        return np.array([np.bincount(leaf, minlength=self.length.shape[1]) for leaf in self.leaves(rows)])

    def grow(self, counts: np.ndarray) -> None:
        """Set path lengths from the counts of all rows: a path ends where, scaled to the tree's size, at most one row is left."""
        self.length = np.full(counts.shape, np.nan)
        for depth in range(self.depth + 1):
            width = 2 ** (self.depth - depth)
            left = np.repeat(counts.reshape(TREES, -1, width).sum(axis=2), width, axis=1) * self.size / self.n_rows
            ends = np.isnan(self.length) & ((left <= 1) | (depth == self.depth))
            self.length[ends] = depth + _path_constant(left[ends])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; short mean paths score high."""
        total = np.zeros(len(rows))
        for length, leaf in zip(self.length, self.leaves(rows), strict=True):
            total += length[leaf]
        return 2.0 ** (-total / TREES / max(float(_path_constant(np.array(self.size))), 1e-9))


def calibrate(scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray) -> float:
    """The score above which dropping costs least on labelled rows, counted by distinct score; infinity if dropping never helps."""
    order = np.argsort(-scores)
    gain = np.cumsum((n_bad - GOOD_ROW_COST * n_good)[order])
    if not len(gain) or gain.max() <= 0:
        return float("inf")
    best = int(gain.argmax())
    below = scores[order][best + 1] if best + 1 < len(scores) else 0.0
    return float((scores[order][best] + below) / 2)


def fit(known: DataFrame) -> tuple[IsolationForest, float] | None:
    """The forest and the score from which to drop, from all rows of ``known``: the statistics and ``good``, 1 or 0.

    Tasks reduce their rows to ranges, leaf counts and counts by score; only their sums reach the session's process.
    None without good rows.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = ratios(rows)
                yield pd.DataFrame({"feature": range(x.shape[1]), "low": x.min(axis=0), "high": x.max(axis=0), "n": int(rows["good"].sum())})

    found = (known.mapInPandas(ranges, "feature int, low double, high double, n long").groupBy("feature")
             .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).toPandas().sort_values("feature"))
    if not len(found) or not found["n"].iloc[0]:
        return None
    forest = IsolationForest(found["low"].to_numpy(), found["high"].to_numpy(), int(found["n"].iloc[0]))

    def leaf_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = sum((forest.count(ratios(rows)) for rows in batches if len(rows)), np.zeros(forest.length.shape, np.int64)).ravel()
        leaf = np.flatnonzero(counts)
        yield pd.DataFrame({"leaf": leaf, "n": counts[leaf]})

    filled = known.where("good = 1").mapInPandas(leaf_counts, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.length.size, np.int64)
    counts[filled["leaf"]] = filled["n"]
    forest.grow(counts.reshape(forest.length.shape))

    @F.pandas_udf("long")
    def step(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(np.rint(forest.scores(ratios(rows)) * SCORE_STEPS).astype("int64"))

    by_score = (known.select("good", step(F.struct(*STATISTICS)).alias("step")).groupBy("step")
                .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).toPandas())
    return forest, calibrate(by_score["step"].to_numpy() / SCORE_STEPS, by_score["good"].to_numpy(), by_score["bad"].to_numpy())


def least_hashes(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows with the least hashes of ``doc_id``.

    Rows are counted by the first 16 bits of the hash to see how far the sample reaches, so that only
    about ``most`` rows are put in order, however many tasks read ``rows``.
    """
    start = F.shiftright(F.xxhash64("doc_id"), 48)
    reached, last = 0, None
    for part in rows.groupBy(start.alias("start")).count().orderBy("start").collect():
        reached, last = reached + part["count"], part["start"]
        if reached >= most:
            break
    return rows.where(start <= F.lit(last)).orderBy(F.xxhash64("doc_id"), *STATISTICS, "good").limit(most)


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> DataFrame:
    """(doc_id, the statistics, base_failed, score, kept) of every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); null or unmatched labels are not
    used. Without rows labelled good only the fixed limits decide. The fit takes all labelled rows
    within the limits. Null texts have no words and fail the limits. Repeated rows are judged alike.
    """
    @F.pandas_udf(", ".join(f"{c} long" for c in STATISTICS))
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([statistics(t) for t in batch], columns=STATISTICS, dtype="int64")

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = stored(docs.select(F.col(doc_id).alias("doc_id"), counted(utf8(text)).alias("s")).select("doc_id", "s.*")
             .withColumn("base_failed", failed))
    marked = (labels.select(F.col(doc_id).alias("doc_id"), F.col(quality).alias("good")).where("doc_id IS NOT NULL AND good IN (0, 1)"))
    model = fit(stored(stats.where(~F.col("base_failed")).join(marked, "doc_id").select(*STATISTICS, "good")))

    @F.pandas_udf("score double, anomaly boolean")
    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        score = model[0].scores(ratios(rows)) if model else np.zeros(len(rows))
        return pd.DataFrame({"score": score, "anomaly": score > (model[1] if model else np.inf)})

    return (stats.withColumn("verdict", scored(F.struct(*STATISTICS)))
            .select("doc_id", *STATISTICS[:5], "base_failed", (~F.col("base_failed") & ~F.col("verdict.anomaly")).alias("kept"),
                    "verdict.score", *STATISTICS[5:]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdicts of all documents, calibrated on the labels table."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
