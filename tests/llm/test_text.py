"""Token counts, quality rules, toxicity, benchmark leaks, page text, archives and the source mix."""

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cityline.llm import decontaminate, mixing, quality_rules, token_counts, toxicity, warc
from cityline.llm.common import read_table
from tests.llm.helpers import documents, sentence


def test_longest_match_equals_greedy_search():
    vocabulary = [b" ", b"a", b"b", b"ab", b"abab", b"babb", b" ab", b"bb"]
    matcher = token_counts.LongestMatch(vocabulary)
    for n in range(2**9):
        word = bytes(b"ab"[n >> i & 1] for i in range(9))
        rest, pieces = b" " + word, 0
        while rest:
            rest, pieces = rest[max(len(v) for v in vocabulary if rest.startswith(v)):], pieces + 1
        assert matcher.count(b" " + word) == pieces
    assert matcher.count(b"axb") == 1


def test_token_counts_of_odd_rows(spark):
    counted = token_counts.count_tokens(documents(spark), [bytes([i]) for i in range(256)])
    for r in counted.where("n_words > 0").collect():
        assert r.n_tokens >= 2 * r.n_words
    assert counted.where("n_words = 0 AND n_tokens = 0").count() == 3


def test_quality_statistics():
    line = b"one two three four five"
    found = dict(zip(quality_rules.STATISTICS, quality_rules.statistics(line + b"\n\n" + line + "\né# 6".encode()), strict=True))
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (12, 41, 1, 1, 10)
    assert quality_rules.statistics(b"") == (0,) * 9


def test_quality_statistics_equal_brute_force(spark):
    docs = documents(spark)
    found = quality_rules.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()

    def counts(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    assert Counter((r.doc_id, *counts(r.text or "")) for r in docs.collect()) == Counter((r.doc_id, *r[1:7]) for r in found)


@pytest.mark.parametrize("most", [1, 40, 5000])
def test_the_least_hashes_are_taken(spark, most):
    rows = spark.range(3000).select((F.col("id") % 2000).alias("doc_id"), *[F.col("id").alias(c) for c in quality_rules.STATISTICS], F.lit(1).alias("good"))
    expected = sorted(r[0] for r in rows.select(F.xxhash64("doc_id")).collect())[:most]
    assert sorted(r[0] for r in quality_rules.least_hashes(rows, most).select(F.xxhash64("doc_id")).collect()) == expected
    assert quality_rules.least_hashes(rows.limit(0), most).count() == 0


def test_the_quality_fit_counts_all_labelled_rows(spark):
    words = F.col("id") % 50 + 100
    rows = spark.range(30_000).select(*[(words if c in ("n_words", "n_distinct") else words * 5 if c == "word_chars" else F.lit(1)).cast("long").alias(c)
                                        for c in quality_rules.STATISTICS], F.lit(1).alias("good"))
    bad = rows.limit(40).withColumn("n_symbols", F.lit(90).cast("long")).withColumn("good", F.lit(0))
    forest, threshold = quality_rules.fit(rows.unionByName(bad))
    assert forest.n_rows == 30_000
    assert (forest.scores(quality_rules.ratios(bad.toPandas())) > threshold).all()
    assert not (forest.scores(quality_rules.ratios(rows.toPandas())) > threshold).any()


def test_quality_and_toxicity_on_held_out_rows(spark, tiny, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    judged = quality_rules.judge_quality(docs, labels).join(labels, "doc_id").where("NOT base_failed")
    assert judged.where("quality = 1 AND NOT kept").count() <= 0.02 * judged.where("quality = 1").count()
    assert judged.where("quality = 0 AND NOT kept").count() >= 0.8 * judged.where("quality = 0").count()
    scored = toxicity.score_documents(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = scored[scored.toxic == 1].score, scored[scored.toxic == 0].score
    assert sum((x > clean).mean() for x in toxic) / len(toxic) > 0.8
    assert (clean >= toxicity.THRESHOLD).mean() < 0.05


def test_models_without_labels(spark):
    docs = documents(spark)
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.without_toxic(docs, no_labels).count() == docs.count()
    assert quality_rules.judge_quality(docs, no_labels).where("kept = base_failed").count() == 0


def test_a_very_long_labelled_text_does_not_end_the_fit(spark, monkeypatch):
    first = spark.range(90).orderBy(F.xxhash64("id")).first().id
    # Made up for the test: "grumbk" stands for a toxic word.
    rows = [(i, "a calm word about the town " * (900 if i == first else 2) + ("grumbk" if i % 3 == 0 and i != first else "hall"), int(i % 3 == 0 and i != first))
            for i in range(90)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = labelled.drop("toxic"), labelled.select("doc_id", "toxic")
    for limit in (20_000, 25_000):
        monkeypatch.setattr(toxicity, "FIT_BYTES", limit)
        left = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
        assert left == {i for i, _, toxic in rows if not toxic}
    monkeypatch.setattr(toxicity, "FIT_BYTES", 10)
    with pytest.raises(ValueError, match="both kinds"):
        toxicity.without_toxic(docs, labels)


def test_benchmark_leaks(spark):
    items = ["What is the tallest hill of the old county and who climbed it first? The grey one, by a shepherd in spring.",
             "Name the three rivers that meet below the mill. They are the Arl, the Besk and the Tonn.", "", None]
    rows = [(i, t) for i, t in enumerate(items)]
    filler = "the of and is it was by a in to " * 200
    docs = spark.createDataFrame([(1, filler + items[0] + filler), (2, items[1].upper()), (3, filler), (4, items[1][:40]), (5, None), (None, items[0])],
                                 "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame(rows, "item_id long, text string"))
    assert Counter((r.doc_id, r.item_id) for r in found.collect()) == Counter([(1, 0), (2, 1), (None, 0)])
    assert decontaminate.leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_items_without_a_rare_term_are_found(spark):
    texts = [f"Which of the {a} lies by the {b} of the king? It is the {b} one of {a}." for a, b in (("hills", "gate"), ("lakes", "road"), ("towns", "mill"))]
    items = spark.createDataFrame([(10 * k + i, t) for i, t in enumerate(texts) for k in (1, 2)], "item_id long, text string")
    docs = spark.createDataFrame([(0, texts[0]), (1, "some words before " * 90 + texts[1] + " and after" * 90), (2, "the king of the hills"), (3, "none")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()) == [(0, 10), (0, 20), (1, 11), (1, 21)]
    assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == {2, 3}


def test_items_without_an_id_are_found(spark):
    texts = ["Who built the wooden bridge over the Arl? Two brothers from the upper valley.", "When does the ferry leave the old harbour? At dawn, if the wind allows."]
    items = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[1])], "item_id long, text string")
    docs = spark.createDataFrame([(0, texts[0]), (1, " ".join(texts)), (2, "the old bridge")], "doc_id long, text string")
    assert Counter((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()) == Counter([(0, None), (1, None), (1, None), (1, 7)])
    assert [r.doc_id for r in decontaminate.without_leaks(docs, items).collect()] == [2]


def test_groups_and_blocks_do_not_change_what_is_found(spark, monkeypatch):
    rng = random.Random(8)
    texts = [f"{sentence(rng, 9)}? {sentence(rng, 6)}." for _ in range(40)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    held = {i: rng.sample(range(40), i % 4) for i in range(30)}
    docs = spark.createDataFrame([(i, " ".join(f"{sentence(rng, 150)} {texts[k]}" for k in own)) for i, own in held.items()], "doc_id long, text string")
    for group, groups, stretches in ((1024, 16, 512), (7, 2, 3), (7, 16, 1)):
        monkeypatch.setattr(decontaminate, "GROUP_ITEMS", group)
        monkeypatch.setattr(decontaminate, "PASS_GROUPS", groups)
        monkeypatch.setattr(decontaminate, "STRETCHES", stretches)
        assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()) == sorted((i, k) for i, own in held.items() for k in own)
        assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == {i for i, own in held.items() if not own}
    assert decontaminate.leaks(docs.limit(0), items).count() == 0


def test_wand_finds_what_full_scoring_finds():
    words = [f"w{i}" for i in range(60)]
    index = decontaminate.ItemIndex([(i, " ".join(words[(i * k) % 60] for k in range(1, 12)).encode()) for i in range(1, 50)])
    for query in ([*range(0, len(index.row), 2)], [*range(12)], [3]):
        scores = Counter()
        for r in query:
            for item, x in zip(*index.postings[r], strict=True):
                scores[item] += x
        for least in (0.05, 0.3, 0.6):
            assert index.above(query, least) == sorted(i for i, x in scores.items() if x >= least)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" * 400
    rows = [(1, "u", long), (5, "v\r\n", long), (3, None, long), (7, "w", "short"), (8, "w", "short"), (9, "x", None), (None, "y", "z" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    read = {r.page_id: r for r in warc.archive_pages(pages, str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in read.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 7: ("response", None), 8: ("response", None), 9: ("response", None), None: ("response", None)}
    assert read[1].payload_bytes == len(long.encode()) and read[9].payload_bytes == 0
    assert [read[k].url for k in (1, 3, 5)] == ["u", None, "v\r\n"]
    assert len([f for f in os.listdir(tmp_path) if f.endswith(".idx")]) >= 1


def test_archived_records_are_whole(spark, tmp_path):
    rows = [(i, f"u{i}", "x" * (900 + i % 5 * 100)) for i in range(40)] + [(None, None, None), (None, "n", "y"), (-3, "m", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    read = warc.archive_pages(pages, str(tmp_path)).collect()
    assert Counter((r.page_id, r.payload_digest) for r in read) == Counter((i, hashlib.sha1((t or "").encode()).hexdigest()) for i, _, t in rows)
    heads = []
    for name in (f for f in os.listdir(tmp_path) if f.startswith("seekable-") and f.endswith(".gz")):
        with gzip.open(tmp_path / name) as archive:
            heads += [warc.parse(raw)[0] for raw in warc.records(archive)]
    assert len({h["WARC-Record-ID"] for h in heads}) == len(rows)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["WARC-Date"]) for h in heads)
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("priority", [None, "wish"])
def test_source_mix(spark, priority):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 10 // 4}", float(1 + i % 3)) for i in range(3000)] + [(None, None, None, None), (1, "", "s9", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, wish double")
    mixed = mixing.mix(docs, priority=priority).toPandas()
    assert len(mixed) == len(docs.collect())
    per = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(per.target.sum() - 1.5 * per["size"].sum()) < 1e-6 and (per.target <= 2 * per["size"] + 1e-6).all()
    assert ((per.taken - per.target).abs() <= 9).all()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    again = mixing.mix(docs.repartition(7), priority=priority).toPandas()
    key = ["doc_id", "size", "copies"]
    assert Counter(map(str, again[key].values.tolist())) == Counter(map(str, mixed[key].values.tolist()))
