"""The corpus pipeline stage by stage, on invented documents with planted faults."""

import random

import pytest

import corpus_pipeline
from tests.llm.helpers import sentence

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
          "benchmark": "item_id long, text string"}
ITEM = "Which river runs under the old stone bridge of the northern town? It is the Besk, which rises in the hills."


def write_tables(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage kept: {stage: {doc_id: row}}, and the passage that two texts share."""
    rng = random.Random(3)
    passage = sentence(rng, 90)
    # Made up for the test: "grumbk" stands for a toxic word.
    texts = {i: f"{sentence(rng, 60)} {'grumbk ' * 3 if i % 3 == 0 and i < 90 else ''}{sentence(rng, 60)}" for i in range(120)}
    texts |= {200: texts[100], 201: f"{sentence(rng, 80)}\n{passage}\n{sentence(rng, 30)}", 202: f"{sentence(rng, 50)}\n{passage}\n{sentence(rng, 70)}",
              203: f"{sentence(rng, 60)} {ITEM} {sentence(rng, 60)}", 204: None, 205: ""}
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus") / "tables", documents=rows, labels=[(i, 1, int(i % 3 == 0)) for i in range(90)], benchmark=[(1, ITEM), (2, None)])
    docs, kept = corpus_pipeline.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns[:len(before)] == before
        kept[name] = {r.doc_id: r for r in docs.collect()}
    return texts, passage, kept, folder


def test_each_stage_drops_what_it_is_for(stages):
    texts, passage, kept, _ = stages
    toxic = {i for i in range(90) if i % 3 == 0}
    assert set(kept["toxicity"]) == set(texts) - toxic
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) in ({100, 205}, {200, 205}, {100, 204}, {200, 204})
    assert set(kept["repeated_passages"]) == set(kept["near_duplicates"])
    left = [r.text or "" for r in kept["repeated_passages"].values()]
    assert sum(passage in t for t in left) == 1
    assert set(kept["repeated_passages"]) - set(kept["benchmark_leaks"]) == {203}


def test_clean_texts_stay_whole(stages):
    texts, _, kept, _ = stages
    for i, r in kept["benchmark_leaks"].items():
        assert i in (201, 202) or (r.text or "") == (texts[i] or "")
        assert r.text is None or r.n_chars == len(r.text)


def test_the_mix_takes_whole_copies(stages, spark):
    _, _, kept, folder = stages
    assert set(kept["source_mix"]) <= set(kept["benchmark_leaks"])
    assert all(1 <= r.copies <= 2 for r in kept["source_mix"].values())
    assert {(r.doc_id, r.copies) for r in corpus_pipeline.run(spark, folder).collect()} == {(i, r.copies) for i, r in kept["source_mix"].items()}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path / "tables")).count() == 0
