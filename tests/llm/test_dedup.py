"""Near-duplicates, repeated strings and copied passages against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import xxhash

from cityline.llm import factors, simhash, suffixes
from tests.llm.helpers import documents, sentence, text_table


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark):
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    codes = [fingerprint(r.text) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in range(len(rows)) if bin(codes[i] ^ codes[j]).count("1") <= 4) for i in range(len(rows))]
    least = {c: min((r.doc_id for r, x in zip(rows, label, strict=True) if x == c and r.doc_id is not None), default=None) for c in set(label)}
    expected = Counter((r.doc_id, f"{c:016x}", least[x]) for r, c, x in zip(rows, codes, label, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(label))


def test_vantage_point_tree_finds_all_links():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 30, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres, *[c ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for c in centres],
                                      rng.integers(0, 2**64, 500, dtype=np.uint64)]))
    u, v = simhash.near_links(codes, 4)
    assert (np.bitwise_count(u ^ v) >= 0).all()
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    label = np.arange(len(codes))
    for _ in range(40):
        label = np.where(near, label[None, :], len(codes)).min(axis=1)
    assert len(codes) - len(u) == len(set(label.tolist()))


def strings_removed(texts, length, keep=None):
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        marks = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                marks[i:i + length] = b"\1" * length
        out.append((len(t), sum(marks), sum(b > a for a, b in zip(b"\0" + marks, marks, strict=False)),
                    hashlib.sha256(bytes(x for x, m in zip(t, marks, strict=True) if not m)).hexdigest()))
    return out


def test_repeated_strings(spark, monkeypatch):
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, *x) for r, x in zip(rows, strings_removed([(r.text or "").encode() for r in rows], 120), strict=True))
    assert Counter(map(tuple, suffixes.remove_repeats(docs, length=120).collect())) == expected
    # Anchors with many surroundings are counted instead of sorted; the result is the same.
    monkeypatch.setattr(suffixes, "SORTED_CONTEXTS", 3)
    assert Counter(map(tuple, suffixes.remove_repeats(docs, length=120).collect())) == expected


def test_documents_are_returned_without_their_repeats(spark, tmp_path):
    passage, other = (sentence(random.Random(seed), 120) for seed in (1, 2))
    assert len(passage) > 400 and len(other) > 400
    # é and ĩ end in the same byte, so the repeated string starts inside of both.
    texts = {1: f"one é{passage}.", 2: f"two ĩ{passage}!", 3: other, 4: "short, with é", 5: None, 6: passage[:399]}
    text_table(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    rows = suffixes.document_repeats(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "one .", 2: "two !", 3: other, 4: "short, with é", 5: "", 6: passage[:399]}
    assert {r.doc_id: r.n_removed for r in rows} == {i: len(passage) + 1 if i < 3 else 0 for i in texts}


def test_one_place_of_each_string_stays(spark):
    docs = documents(spark).dropDuplicates(["text"])
    cut = suffixes.without_repeats(docs, length=120)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    before, after = ({r.text[i:i + 120] for r in x.where("text IS NOT NULL AND text NOT LIKE 'ab ab%'").collect() for i in range(len(r.text) - 119)}
                     for x in (docs, cut))
    count = Counter(r.text[i:i + 120] for r in docs.where("text IS NOT NULL").collect() for i in range(len(r.text) - 119))
    left = Counter(r.text[i:i + 120] for r in cut.where("text IS NOT NULL").collect() for i in range(len(r.text) - 119))
    assert before and after
    assert max(count.values()) > 1 and not [s for s, n in left.items() if n > 1 and count[s] > 1]


def test_copied_passages(spark, monkeypatch):
    docs = documents(spark)
    rows = sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: (r[0] is None, r[0] or 0))
    ties = {(r.doc_id, r.text): r.tie for r in docs.select("doc_id", "text", *factors._identity("doc_id", "text")).collect()}
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, ties[r]))
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        marks = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i:i + 20])
            if run in seen:
                marks[i:i + 20] = [True] * 20
            seen.add(run)
        kept = " ".join(w for w, m in zip(words, marks, strict=True) if not m)
        expected[doc_id, text] = (doc_id, len(words), sum(marks), hashlib.sha256(kept.encode()).hexdigest())
    wanted = Counter(expected[r.doc_id, r.text] for r in docs.collect())
    assert Counter(map(tuple, factors.remove_copies(docs).collect())) == wanted
    # Anchors with many different stretches are counted instead of parsed; the result is the same.
    monkeypatch.setattr(factors, "PARSED_STRETCHES", 3)
    assert Counter(map(tuple, factors.remove_copies(docs).collect())) == wanted


def test_edges_of_a_common_passage_are_not_held_in_one_task(spark, monkeypatch):
    def parse_in_one_task(stretches, place, window):
        raise AssertionError(f"{len(stretches)} stretches in one task")

    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join([*(f"a{i}x{k}" for k in range(30)), passage, *(f"b{i}x{k}" for k in range(30))]) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(factors, "PARSED_STRETCHES", 1, raising=False)
    monkeypatch.setattr(factors, "copied_runs", parse_in_one_task)
    assert {r.doc_id: r.n_removed for r in factors.remove_copies(docs).collect()} == {i: 40 if i else 0 for i in range(50)}


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert suffixes.remove_repeats(none).count() == 0
    assert factors.remove_copies(none).count() == 0
