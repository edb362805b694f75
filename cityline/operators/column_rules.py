"""Rules between columns, such as a ZIP code that determines its city, and the rows that break them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ["status_desc", "type_desc", "method_received", "method_received_desc", "location_county", "location_city",
           "location_zip_code"]
RULES_SCHEMA = "determinants string, dependent string, exceptions long, exception_share double"


@dataclass(frozen=True)
class Rule:
    """Rows that agree in ``determinants`` nearly always agree in ``dependent``."""

    determinants: tuple[str, ...]
    dependent: str
    exceptions: int = 0


def value_counts(rows: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """Each combination of values once, with its number of rows ``n``: all that rules depend on."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _by_rule(rules: list[Rule]) -> Column:
    """One entry a rule: its number, a row's values of the determinants, and the dependent value."""
    return F.explode(F.array(*[F.struct(F.lit(i).alias("rule"), F.array(*r.determinants).cast("array<string>").alias("key"), F.col(r.dependent).alias("value"))
                               for i, r in enumerate(rules)])).alias("r")


def _per_value(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    return counts.select("n", _by_rule(rules)).groupBy("r.rule", "r.key", "r.value").agg(F.sum("n").alias("n"))


def find_rules(counts: DataFrame, columns: list[str] = COLUMNS, percent: int = 5) -> list[Rule]:
    """The rules that at most ``percent`` % of the rows break and that no shorter rule implies.

    ``counts`` comes from ``value_counts``. In each group of equal determinants the most frequent value
    stays and the other rows are exceptions. Rules are tried by number of determinants, all of one
    length in one job, and a rule that holds ends the search for longer ones. The driver sees one
    number a rule. Null counts as a value. Without rows no rule holds.
    """
    total = counts.agg(F.sum("n")).first()[0]
    held: list[Rule] = []
    for length in range(len(columns) if total else 0):
        open_rules = [Rule(chosen, dependent) for chosen in combinations(sorted(columns), length) for dependent in columns
                      if dependent not in chosen and not any(r.dependent == dependent and set(r.determinants) <= set(chosen) for r in held)]
        if not open_rules:
            break
        kept = (_per_value(counts, open_rules).groupBy("rule", "key").agg(F.max("n").alias("n")).groupBy("rule").agg(F.sum("n").alias("n")))
        for rule, n in kept.collect():
            if 100 * (total - n) <= percent * total:
                held.append(Rule(open_rules[rule].determinants, open_rules[rule].dependent, total - n))
    return held


def rules_table(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """(determinants, dependent, exceptions, exception_share) of each rule."""
    total = counts.agg(F.sum("n")).first()[0]
    return counts.sparkSession.createDataFrame([(",".join(r.determinants), r.dependent, r.exceptions, r.exceptions / total) for r in rules], RULES_SCHEMA)


def exceptions(rows: DataFrame, counts: DataFrame, rules: list[Rule], columns: list[str] = COLUMNS) -> DataFrame:
    """The rows that break each rule, with the value that the rule lets expect.

    Of equally frequent values the least is expected. Broken combinations of values are found first, so
    that ``rows`` are moved once, whatever the number of rules. Both joins are merge joins, as
    combinations grow with the rows and stored ones look too small to Spark: it would broadcast them.
    """
    if not rules:
        return rows.limit(0).select(*[F.lit("").alias(c) for c in ("determinants", "dependent", "expected")], "*")
    expected = (_per_value(counts, rules).groupBy("rule", "key")
                .agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("expected")))
    names = F.array(*[F.struct(F.lit(",".join(r.determinants)).alias("determinants"), F.lit(r.dependent).alias("dependent")) for r in rules])
    broken = (counts.select(F.struct(*columns).alias("own"), _by_rule(rules)).select("own", "r.*").join(expected.hint("merge"), ["rule", "key"])
              .where(~F.col("value").eqNullSafe(F.col("expected"))).select("own", "expected", names[F.col("rule")].alias("name")))
    same = [rows[c].eqNullSafe(F.col(f"own.{c}")) for c in columns]
    return rows.join(broken.hint("merge"), same).select("name.determinants", "name.dependent", "expected", *[rows[c] for c in rows.columns])
