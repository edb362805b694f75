import random
from itertools import combinations

import numpy as np
import pytest

from cityline.llm import ngram_join
from tests.llm.helpers import text_table


def shingles(text: str | None, n: int) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return set(zip(*(words[i:] for i in range(min(n, len(words)))), strict=False)) if words else set()


def expected(rows, n, percent):
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g) for g in group}
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def near_copies(seed: int, bases: int = 12, copies: int = 9):
    """Made-up texts, each with copies that differ in some words."""
    random.seed(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(bases):
        base = random.choices(vocabulary, k=random.choice([1, 2, 3, 9, 12, 14, 40, 120, 300]))
        for _ in range(copies):
            text = list(base)
            for _ in range(random.randint(0, 1 + len(base) // 40)):
                text[random.randrange(len(text))] = random.choice(vocabulary)
            rows.append((len(rows), " ".join(text[:len(text) - random.randint(0, 1)] or text)))
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_links_equal_those_of_all_pairs(spark, n, percent):
    rows = near_copies(n) + [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE  two"), (905, "one two three")]
    found = ngram_join.linked_documents(text_table(spark, rows), words_per_run=n, percent=percent)
    assert sorted(map(tuple, found.collect())) == expected(rows, n, percent)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_RUNS", 300)
    rows = near_copies(8, 4, 40)
    assert sorted(map(tuple, ngram_join.linked_documents(text_table(spark, rows), words_per_run=3, percent=90).collect())) == expected(rows, 3, 90)


def test_tree_links_connect_what_is_similar():
    random.seed(4)
    for percent in (50, 80, 90):
        for _ in range(40):
            base = random.sample(range(1000), 30)
            sets = sorted(tuple(sorted(set(random.sample(base, random.randint(24, 30)) + random.sample(range(1000), random.randint(0, 4))))) for _ in range(12))
            group = list(range(12))
            for a, b in combinations(range(12), 2):
                if 100 * len({*sets[a]} & {*sets[b]}) >= percent * len({*sets[a]} | {*sets[b]}):
                    group = [group[b] if g == group[a] else g for g in group]
            links = ngram_join.tree_links([np.array(s, np.uint64) for s in sets], np.arange(12), percent)
            found = list(range(12))
            for a, b in links:
                assert 100 * len({*sets[a]} & {*sets[b]}) >= percent * len({*sets[a]} | {*sets[b]})
                found = [found[b] if g == found[a] else g for g in found]
            assert [found.index(g) for g in found] == [group.index(g) for g in group]


def test_repeated_rows_null_ids_extra_columns_and_an_empty_table(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x")]
    docs = spark.createDataFrame([(i, t, 1, b"2") for i, t in rows], "doc_id long, text string, n long, key binary")
    found = sorted(map(tuple, ngram_join.linked_documents(docs).collect()), key=str)
    assert found == [(7, 1, 7), (7, 1, 7), (None, 1, 7), (None, 1, None)]
    assert ngram_join.linked_documents(docs.limit(0)).collect() == []


def test_only_texts_that_are_compared_are_moved(spark):
    texts = spark.range(20_000).selectExpr("unhex(md5(string(id))) text_key", "string(id) text")
    wanted = texts.where("text % 10 = 0").select("text_key")
    found = {int(r.text) for r in ngram_join._with_keys_of(wanted, texts).collect()}
    assert found >= set(range(0, 20_000, 10))
    assert len(found) < 4_000
    assert ngram_join._with_keys_of(wanted.limit(0), texts).count() == 0


def test_component_search_leaves_few_shuffle_files(spark):
    def files():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    chain = spark.range(200).selectExpr("id u", "id + 1 v")
    before = files()
    labels = ngram_join.connected_components(chain)
    # Each round leaves the small shuffle of its check sum only.
    assert files() - before < 100
    assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(201)}
