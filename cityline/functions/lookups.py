"""Exact-match value lookups driven by the ``code_map`` table.

A lookup replaces a whole value equal to a ``source_value`` of one map with its
``target_value`` (case-sensitive, no trimming); other values pass through.

The map is a small, fixed configuration table. When it holds at most ``MAX_INLINE_ENTRIES``
pairs it is read once (a bounded ``limit`` + ``collect``) and inlined as a literal map
expression, so the replacement runs inside whole-stage code generation with no join at all.
Beyond that bound the lookup is a plain left join, which Spark plans as a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_ENTRIES = 10_000

# Literal map expressions per lookup object (keyed by identity, holding the object itself).
_MAP_COLUMNS: dict[int, tuple] = {}


@dataclass(frozen=True)
class Lookup:
    """One named map. ``pairs`` is set when the map was small enough to inline."""

    name: str
    pairs: tuple[tuple[str, str], ...] | None
    table: DataFrame

    @property
    def inline(self) -> bool:
        return self.pairs is not None

    def sources(self) -> list[str]:
        return [s for s, _ in self.pairs or ()]

    def targets(self) -> list[str]:
        return sorted({t for _, t in self.pairs or ()})

    def map_column(self) -> Column:
        """The map as one literal expression, built once per lookup and reused by every use."""
        cached = _MAP_COLUMNS.get(id(self))
        if cached is not None and cached[0] is self:
            return cached[1]
        if not self.pairs:
            col = F.create_map().cast("map<string,string>")
        else:
            col = F.map_from_arrays(F.array(*[F.lit(s) for s, _ in self.pairs]),
                                    F.array(*[F.lit(t) for _, t in self.pairs]))
        _MAP_COLUMNS[id(self)] = (self, col)
        return col

    def lookup(self, col: Column | str) -> Column:
        """The mapped value of ``col``, or NULL when it has no mapping (inline maps only)."""
        c = F.col(col) if isinstance(col, str) else col
        return F.try_element_at(self.map_column(), c)


def load_lookup(code_map: DataFrame, name: str, max_inline: int = MAX_INLINE_ENTRIES) -> Lookup:
    """Load map ``name`` from a code_map DataFrame, inlining it when it is small."""
    table = (code_map.filter(F.col("map_name") == name)
             .select("source_value", "target_value").dropDuplicates(["source_value"]))
    rows = table.limit(max_inline + 1).collect()
    if len(rows) > max_inline:
        return Lookup(name, None, table)
    pairs = tuple(sorted((r["source_value"], r["target_value"]) for r in rows))
    return Lookup(name, pairs, table)


def load_lookups(code_map: DataFrame, names: list[str], max_inline: int = MAX_INLINE_ENTRIES) -> dict[str, Lookup]:
    """Load several maps with one bounded read of the code_map table."""
    wanted = code_map.filter(F.col("map_name").isin(names)).select("map_name", "source_value", "target_value")
    rows = wanted.dropDuplicates(["map_name", "source_value"]).limit(max_inline * len(names) + 1).collect()
    out = {}
    for name in names:
        table = (code_map.filter(F.col("map_name") == name)
                 .select("source_value", "target_value").dropDuplicates(["source_value"]))
        pairs = [(r["source_value"], r["target_value"]) for r in rows if r["map_name"] == name]
        if len(rows) > max_inline * len(names) or len(pairs) > max_inline:
            out[name] = Lookup(name, None, table)
        else:
            out[name] = Lookup(name, tuple(sorted(pairs)), table)
    return out


def replace_values(df: DataFrame, columns: list[str], lookup: Lookup) -> DataFrame:
    """Replace whole values of ``columns`` found in the map; others pass through (one pass)."""
    if lookup.inline:
        return df.withColumns({c: F.coalesce(lookup.lookup(c), F.col(c)) for c in columns})
    out = df
    for c in columns:
        side = lookup.table.select(F.col("source_value").alias(f"__src_{c}"),
                                   F.col("target_value").alias(f"__tgt_{c}"))
        out = (out.join(side, out[c] == side[f"__src_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"__tgt_{c}"), F.col(c)))
               .drop(f"__src_{c}", f"__tgt_{c}"))
    return out.select(*df.columns)


def map_with_default(df: DataFrame, source: str, target: str, lookup: Lookup, default: str) -> DataFrame:
    """Add ``target`` = the map's value for ``source``, else ``default`` (NULL gives default)."""
    if lookup.inline:
        return df.withColumn(target, F.coalesce(lookup.lookup(source), F.lit(default)))
    side = lookup.table.select(F.col("source_value").alias("__src"), F.col("target_value").alias("__tgt"))
    return (df.join(side, df[source] == side["__src"], "left")
            .withColumn(target, F.coalesce(F.col("__tgt"), F.lit(default)))
            .drop("__src", "__tgt"))
