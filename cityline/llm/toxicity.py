"""Toxicity scores by a small bidirectional recurrent network, trained in numpy.

A text is read in overlapping windows of words. A word enters as evidence gathered from labelled
texts: how much more often the word itself, and each of its beginnings of some lengths in
characters, stands in toxic texts than elsewhere. So a new word made of a known bad stem still
counts. A gated recurrent network reads each window in both directions, attention picks what
matters in it, and the text scores as its worst window does.

The network is fitted on a bounded sample of labelled texts. Every window of every text is scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import free_name, read_table, small_batches, utf8

#: Labelled texts at most that the network is fitted on, and bytes of them.
FIT_ROWS, FIT_BYTES = 2500, 10_000_000
WINDOW, STEP = 24, 20
STEMS = (4, 5, 6, 7, 8, 10)
INPUTS = 1 + len(STEMS)
UNITS = 8
#: Texts that a word's share among toxic texts is drawn towards the overall share by.
PRIOR = 4.0
REMEMBERED_WORDS = 100_000
THRESHOLD = 0.7
#: Rejecting a clean text costs as much as letting so many toxic ones pass.
CLEAN_ROW_COST = 3
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(None, PUNCTUATION).split()


def count_parts(bags: list[set[bytes]]) -> list[Counter]:
    """In how many texts each word stands, then each beginning of 4, 5, ... bytes."""
    counts = [Counter() for _ in range(INPUTS)]
    for words in bags:
        counts[0].update(words)
        for count, n in zip(counts[1:], STEMS, strict=True):
            count.update({word[:n] for word in words if len(word) >= n})
    return counts


def weigh_evidence(toxic: list[Counter], clean: list[Counter], share: float) -> list[dict[bytes, float]]:
    """Log odds, against the overall share, that a text with a given word or beginning is toxic."""
    share = min(max(share, 0.01), 0.99)
    base, bad, good = math.log(share / (1 - share)), PRIOR * share, PRIOR * (1 - share)
    return [{part: odds for part, n in counts.items() if n + others[part] > 2
             and abs(odds := math.log((n + bad) / (others[part] + good)) - base) > 0.3} for counts, others in zip(toxic, clean, strict=True)]


def inputs_of(word: bytes, evidence: list[dict[bytes, float]]) -> list[float]:
    return [evidence[0].get(word, 0.0), *[table.get(word[:n], 0.0) for table, n in zip(evidence[1:], STEMS, strict=True)]]


def windows(n_words: int) -> np.ndarray:
    """The first word of each window; together they cover all words."""
    return np.arange(0, max(1, n_words - WINDOW + STEP), STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Gated recurrent units in both directions, attention pooling, and a logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"attend": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"w{way}": draw(INPUTS, 3 * UNITS), f"b{way}": np.zeros(3 * UNITS, np.float32), f"u{way}": draw(UNITS, 3 * UNITS)}

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """What words add to the gates, forwards and backwards. It doesn't depend on their place."""
        return np.concatenate([inputs @ self.p[f"w{way}"] + self.p[f"b{way}"] for way in "fb"], axis=-1)

    def read(self, gates: np.ndarray, tape: list | None = None) -> np.ndarray:
        """States (steps, windows, 2 * UNITS) for gate inputs (steps, windows, 6 * UNITS)."""
        steps, n, _ = gates.shape
        states = np.empty((steps, n, 2 * UNITS), np.float32)
        for k, way in enumerate("fb"):
            h, u = np.zeros((n, UNITS), np.float32), self.p[f"u{way}"]
            own, mine = slice(3 * UNITS * k, 3 * UNITS * (k + 1)), slice(UNITS * k, UNITS * (k + 1))
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                x, hu = gates[t, :, own], h @ u
                zr = 1 / (1 + np.exp(-(x[:, :2 * UNITS] + hu[:, :2 * UNITS])))
                z, r = zr[:, :UNITS], zr[:, UNITS:]
                new = np.tanh(x[:, 2 * UNITS:] + r * hu[:, 2 * UNITS:])
                if tape is not None:
                    tape.append((way, t, h, z, r, new, hu[:, 2 * UNITS:]))
                h = new + z * (h - new)
                states[t, :, mine] = h
        return states

    def logits(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = states @ self.p["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], weight, pooled

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over windows with inputs (steps, windows, INPUTS)."""
        tape: list = []
        states = self.read(self.gates(inputs), tape)
        logit, weight, pooled = self.logits(states)
        error = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * self.p["out"]
        d_weight = np.einsum("tnu,nu->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tn,tnu->u", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        back = {way: np.zeros((len(labels), UNITS), np.float32) for way in "fb"}
        for way, t, h, z, r, new, hu in reversed(tape):
            u = self.p[f"u{way}"]
            dh = back[way] + d_states[t, :, :UNITS] if way == "f" else back[way] + d_states[t, :, UNITS:]
            d_new = dh * (1 - z) * (1 - new * new)
            d_x = np.concatenate([dh * (h - new) * z * (1 - z), d_new * hu * r * (1 - r), d_new], axis=1)
            d_hu = np.concatenate([d_x[:, :2 * UNITS], d_new * r], axis=1)
            g[f"u{way}"] += h.T @ d_hu
            g[f"w{way}"] += inputs[t].T @ d_x
            g[f"b{way}"] += d_x.sum(axis=0)
            back[way] = dh * z + d_hu @ u.T
        return g

    def fit(self, inputs: np.ndarray, labels: np.ndarray, updates: int = 400, rate: float = 0.02, seed: int = 3) -> None:
        """Adam on batches of windows."""
        random, mean, square = np.random.default_rng(seed), {}, {}
        for step in range(1, updates + 1):
            batch = random.integers(0, len(labels), 256)
            for k, x in self.gradients(inputs[:, batch], labels[batch]).items():
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * x
                square[k] = 0.99 * square.get(k, 0) + 0.01 * x * x
                self.p[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


class ToxicityModel:
    """Evidence, network and calibration; scores texts."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        bags = [set(words_of(t)) for t in texts]
        self.network = Network()
        half = np.arange(len(texts)) % 2 == 0
        # Texts are not read with evidence that they gave themselves.
        counts = [[count_parts([b for b, x in zip(bags, side & (toxic == y), strict=True) if x]) for y in (1, 0)] for side in (half, ~half)]
        tables = [weigh_evidence(*x, float(toxic.mean())) for x in counts]
        rows, labels, known = [], [], ({}, {})
        for text, bag, y, own in zip(texts, bags, toxic, half, strict=True):
            w, inputs = words_of(text), known[int(own)]
            if len(inputs) > REMEMBERED_WORDS:
                inputs.clear()
            inputs.update((x, inputs_of(x, tables[int(own)])) for x in bag.difference(inputs))
            seen = np.array([*map(inputs.__getitem__, w), *[[0.0] * INPUTS] * WINDOW], np.float32)
            starts = windows(len(w))
            force = np.array([seen[a:a + WINDOW].max(axis=1).max() for a in starts])
            # A toxic text is toxic somewhere: its most suspicious window stands for it. All windows of a clean one are clean.
            for at in {int(force.argmax())} | (set() if y else {len(starts) // 2}):
                rows.append(seen[starts[at]:starts[at] + WINDOW])
                labels.append(y)
        del known, bags
        self.network.fit(np.stack(rows, axis=1), np.array(labels, np.float32))
        self.shift = 0.0
        worst = np.empty(len(texts))
        for side, table in ((half, tables[1]), (~half, tables[0])):
            self.evidence = table
            self.forget()
            worst[side] = np.concatenate([self.worst_logits([words_of(t) for t in some]) for some in small_batches(
                t for t, x in zip(texts, side, strict=True) if x)]) if side.any() else []
        self._calibrate(worst, toxic)
        self.evidence = weigh_evidence(*([a + b for a, b in zip(*x, strict=True)] for x in zip(*counts, strict=True)), float(toxic.mean()))
        self.forget()

    def forget(self) -> None:
        """Words met so far and what they add to the gates; a worker keeps them from task to task."""
        self.known: dict[bytes, int] = {}
        self.word_gates = np.repeat(self.network.gates(np.zeros((1, INPUTS), np.float32)), 1024, axis=0)

    def _calibrate(self, worst: np.ndarray, toxic: np.ndarray) -> None:
        """Shift the logits so that ``THRESHOLD`` is where labelled texts are told apart best."""
        order = np.argsort(worst)
        ranked, y = worst[order], toxic[order]
        errors = np.concatenate([[0], np.cumsum(y)]) + CLEAN_ROW_COST * np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        best = np.flatnonzero(errors == errors.min())
        middle = int(best[len(best) // 2])
        cut = (ranked[max(0, middle - 1)] + ranked[min(len(ranked) - 1, middle)]) / 2
        self.shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)

    def worst_logits(self, texts: list[list[bytes]]) -> np.ndarray:
        """The greatest logit among each text's windows."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        known = self.known
        ids, firsts, owners, at = [], [], [], 0
        for k, words in enumerate(texts):
            new = set(words).difference(known)
            if new:
                first, last = len(known) + 1, len(known) + 1 + len(new)
                known.update(zip(new, range(first, last), strict=True))
                if last > len(self.word_gates):
                    self.word_gates = np.concatenate([self.word_gates, np.empty((last, 6 * UNITS), np.float32)])
                self.word_gates[first:last] = self.network.gates(np.array([inputs_of(x, self.evidence) for x in new], np.float32))
            ids.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            ids.append(np.zeros(WINDOW, np.int32))
            starts = windows(len(words))
            firsts.append(starts + at)
            owners.append(np.full(len(starts), k))
            at += len(words) + WINDOW
        words, first, owner = np.concatenate(ids), np.concatenate(firsts), np.concatenate(owners)
        worst = np.full(len(texts), -np.inf)
        steps = np.arange(WINDOW)[:, None]
        for a in range(0, len(first), 1024):
            logit = self.network.logits(self.network.read(self.word_gates[words[first[a:a + 1024] + steps]]))[0]
            np.maximum.at(worst, owner[a:a + 1024], logit)
        return worst

    def scores(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [_sigmoid(self.worst_logits([words_of(t) for t in texts]) + self.shift) for texts in small_batches(batch)]
            yield pd.Series(np.concatenate(out) if out else np.empty(0))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Fit on the labelled texts with the least hashes of their ids, within ``FIT_ROWS`` and ``FIT_BYTES``.

    A text that no longer fits is left out, and very long ones come last, so that they take no room
    from the others. Rows with a null id or a label other than 0 and 1 are not used. Without
    labelled texts of both kinds there is no model; if there are, but not within the limits, it is an error.
    """
    usable = (labels.select(F.col(doc_id).alias("labelled"), F.col(toxic).cast("int").alias("toxic"))
              .where("labelled IS NOT NULL AND toxic IN (0, 1)"))
    chosen = usable.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(FIT_ROWS)
    rows = (docs.select(F.col(doc_id).alias("id"), utf8(text).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
            .select("id", "text", "toxic").checkpoint())
    texts, marks, size = [], [], 0
    length = F.octet_length("text")
    for row in rows.where(length <= FIT_BYTES).orderBy(length > FIT_BYTES // 100, F.xxhash64("id"), "text", "toxic").toLocalIterator():
        if size + len(row["text"]) > FIT_BYTES:
            continue
        size += len(row["text"])
        texts.append(bytes(row["text"]))
        marks.append(row["toxic"])
    if len(set(marks)) == 2:
        return ToxicityModel(texts, np.array(marks))
    if usable.join(docs.select(F.col(doc_id).alias("labelled")), "labelled", "left_semi").select("toxic").distinct().count() == 2:
        raise ValueError("Toxic and clean labelled texts exist, but those within the limits of the fit are not of both kinds.")
    return None


def toxicity(model: ToxicityModel | None, text: str, spark: SparkSession) -> Column:
    """A column with the score of every text, 0 to 1; 0 throughout without a model."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from shared.value.scores(texts)

    return column(utf8(text))


def learning_rows(labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Labels to learn from; a third of all ids is held out for measuring."""
    return labels.where(~held_out(doc_id))


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``. Null and empty texts are scored as an empty window."""
    model = train(docs, learning_rows(labels, doc_id), doc_id, text)
    scored = docs.select(F.col(doc_id).alias("doc_id"), held_out(doc_id).alias("held_out"), toxicity(model, text, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below the threshold; all columns stay as they are."""
    score = free_name(docs, "toxicity")
    model = train(docs, learning_rows(labels, doc_id), doc_id, text)
    return docs.withColumn(score, toxicity(model, text, docs.sparkSession)).where(F.col(score) < THRESHOLD).select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
