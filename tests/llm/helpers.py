"""Small invented corpora with odd rows, for tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, copies int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 7))) for _ in range(n))


def documents(spark, seed=5):
    """Documents that share passages, with copies, nulls, empty texts, repeated ids and rows, and columns named like internal ones."""
    rng = random.Random(seed)
    passages = [sentence(rng, 70) for _ in range(4)]
    texts = []
    for i in range(40):
        parts = [sentence(rng, rng.randint(0, 60)), rng.choice(passages), sentence(rng, rng.randint(0, 30)), rng.choice([*passages, ""])[:rng.randint(0, 500)]]
        texts.append("\n".join(parts))
    texts += [texts[0], texts[1] + " end", "", None, "  \n ", "ab " * 300, "é" * 450, "Ünï " * 120, sentence(rng, 3000) + passages[0]]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[2], None, None, None, None, None), (4, "another text under a known id " * 3, "en", "s1", 1, "y", 2)]
    return spark.createDataFrame(rows, SCHEMA)


def text_table(spark, rows):
    """A table of (doc_id, text)."""
    return spark.createDataFrame(rows, "doc_id long, text string")
