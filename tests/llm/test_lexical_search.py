import math
import random
import re
from collections import Counter

import pytest

from cityline.llm import lexical_search
from tests.llm.helpers import text_table


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]


def expected(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    found_in = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda x: x[:3])[:best], 1)]
    return sorted(out, key=str)


def invented(seed, n):
    """Made-up texts over a vocabulary with frequent and rare words, some with marks and other letters."""
    rng = random.Random(seed)
    vocabulary = [w + rng.choice(["", "", "É", "9", "-x", "_y"]) for w in map("Word{}".format, range(300))]
    weights = [1 / (k + 1) for k in range(300)]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.choice([0, 1, 5, 20, 90]))) for _ in range(n)]


@pytest.mark.parametrize("cells", [1 << 20, 2000])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "BUCKET_CELLS", cells)
    monkeypatch.setattr(lexical_search, "GROUP_ITEMS", 7)
    docs = list(enumerate(invented(1, 400))) + [(None, "Word7 word9 Word1"), (3, "Word7 word9 Word1"), (3, "Word7 word9 Word1"), (9999, None)]
    items = list(enumerate(invented(2, 25))) + [(0, "word1 word2 word3"), (70, "unknown"), (71, None), (72, "!"), (None, "word5"), (None, "word5")]
    found = lexical_search.best_documents(text_table(spark, docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, 10)


def test_several_passes_give_the_same(spark, monkeypatch):
    docs, items = list(enumerate(invented(3, 60))), list(enumerate(invented(4, 12)))
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 400)
    found = lexical_search.best_documents(text_table(spark, docs), spark.createDataFrame(items, "item_id int, text string"), best=3)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, 3)


def test_empty_tables(spark):
    docs, items = text_table(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).collect() == []
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []
