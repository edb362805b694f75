"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie. When no vocabulary entry continues the current match, a failure link
leads to the trie node of the text that is left after the longest entries are taken off the front,
and the number of those entries is stored with the link. So every byte is read once, however the
match turns out, and the pieces themselves are never built.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import read_table, utf8

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def read_vocabulary(path: str) -> list[bytes]:
    """The entries of a rank file: a base64 entry and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the pieces of greedy longest match against a vocabulary of byte strings."""

    def __init__(self, vocabulary: list[bytes]):
        self.child: dict[int, int] = {}
        ends = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                key = node << 8 | byte
                if (after := self.child.get(key)) is None:
                    after = self.child[key] = len(ends)
                    ends.append(False)
                node = after
            ends[node] = node > 0
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        below: list[list[tuple[int, int]]] = [[] for _ in ends]
        for key, after in self.child.items():
            below[key >> 8].append((key & 255, after))
        todo = deque([0])
        while todo:
            node = todo.popleft()
            for byte, after in below[node]:
                todo.append(after)
                if ends[after]:
                    self.link[after], self.popped[after] = 0, 1
                    continue
                at, popped = self.link[node], self.popped[node]
                while at >= 0 and (step := self.child.get(at << 8 | byte)) is None:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[after], self.popped[after] = step, popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 (unknown) if the vocabulary can't spell it that way."""
        child, link, popped, node, pieces = self.child.get, self.link, self.popped, 0, 0
        for byte in word:
            while (after := child(node << 8 | byte)) is None:
                pieces += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = after
        while node > 0:
            pieces += popped[node]
            node = link[node]
        return pieces if node == 0 else 1


class _Remembered(dict):
    def __init__(self, matcher: LongestMatch):
        super().__init__()
        self.count = matcher.count

    def __missing__(self, word: bytes) -> int:
        found = self[word] = self.count(b" " + word)
        return found


def count_tokens(docs: DataFrame, vocabulary: list[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_words, n_tokens) of every row.

    Each white-space separated word is matched with one space before it, as byte-level
    vocabularies hold words inside a sentence. A word that the vocabulary can't spell is one
    token. Null and empty texts have none. The vocabulary is sent to every executor; its size
    does not depend on the documents.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Remembered(matcher.value)
        for batch in texts:
            rows = []
            for t in batch:
                words = t.split()
                rows.append((len(words), sum(map(known.__getitem__, words))))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    counted = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(utf8(text)).cast("long").alias("n_bytes"),
                          counts(utf8(text)).alias("found"))
    return counted.select("doc_id", "n_bytes", "found.n_words", "found.n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy longest-match token counts of all documents, with a public byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(os.path.join(folder, VOCABULARY)))
