"""Order-independent fingerprints of row groups, to find which partitions changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_fingerprints(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key``: row count and two sums of 64-bit row hashes (a multiset fingerprint).

    Sums are commutative, so the fingerprint ignores row order and file layout, and it is a
    plain partial-combining aggregation. Two independent hash functions make a collision
    between different multisets vanishingly unlikely.
    """
    cols = [F.col(c) for c in columns]
    # Summed as decimals: exact, and wide enough for 10^11 rows of 64-bit hashes per group.
    h1 = F.xxhash64(*cols).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), *cols).cast("decimal(20,0)")
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def changed_keys(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys whose multiset of rows differs between ``old`` and ``new``, with presence flags."""
    a = group_fingerprints(old, key, columns).select(key, *[F.col(c).alias(f"old_{c}") for c in ("n", "h1", "h2")])
    b = group_fingerprints(new, key, columns).select(key, *[F.col(c).alias(f"new_{c}") for c in ("n", "h1", "h2")])
    j = a.join(b, key, "full")
    same = F.lit(True)
    for c in ("n", "h1", "h2"):
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return j.filter(~same).select(key, F.col("new_n").isNotNull().alias("present"))
