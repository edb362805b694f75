import random
import re
from collections import Counter, defaultdict

import pytest

from cityline.llm import collocations


def expected(rows, least, max_words, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        within = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i:i + k]] = max(within[p[i:i + k]], a)
        ranked = []
        for p, a in frequent.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if within[p] < a:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def invented(seed, n):
    """Made-up texts with set phrases, marks, tabs, control characters and other letters."""
    rng = random.Random(seed)
    parts = ["New York", "in the", "in the end", "of the new York Times", "Çà et là", "a", "b", "a\0b", "a\1", "a\1\2 c", "x-y z", "Ünï \U0001F600"]
    parts += [f"w{i}" for i in range(60)]
    marks = [" ", " ", " ", " ", "\t ", ". ", ", ", "\n", "\x0b", "!"]
    return [(rng.choice(["en", "en", "fr", "und", None]), "".join(rng.choice(parts) + rng.choice(marks) for _ in range(rng.choice([0, 3, 80])))) for _ in range(n)]


@pytest.mark.parametrize(("burst", "spill", "max_words"), [(1 << 13, 1 << 20, 5), (4, 60, 5), (4, 60, 3)])
def test_collocations_equal_counting_everything(spark, monkeypatch, burst, spill, max_words):
    monkeypatch.setattr(collocations, "BURST_ENTRIES", burst)
    monkeypatch.setattr(collocations, "SPILL_ENTRIES", spill)
    monkeypatch.setattr(collocations, "COUNTED_WORDS", spill)
    rows = invented(max_words, 300) + [("en", None), ("en", ""), (None, "one two")] + [("de", "immer wieder, immer wieder")] * 7
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    found = collocations.collocations(docs, least=5, max_words=max_words, best=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, max_words, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10**12 + 7
    phrases = spark.createDataFrame([("en", "a b", big), ("en", "a", big + 5), ("en", "b", big + 9)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 10**13 + 1)], "lang string, n long")
    row = collocations.rank_collocations(phrases, totals, 5).first()
    assert row.score == 1000 * big * (10**13 + 1) // ((big + 5) * (big + 9))


def test_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
