"""Rules between columns against brute force."""

from itertools import combinations

import pytest

from cityline.operators import column_rules
from cityline.plans import publishing
from cityline.plans.context import stage_rows
from cityline.plans.warehouse import Warehouse


def broken_rows(rows, chosen, dependent):
    """The fewest rows to remove, from a pandas frame."""
    if not chosen:
        return len(rows) - rows[dependent].value_counts(dropna=False).max()
    sizes = rows.groupby([*chosen, dependent], dropna=False).size()
    return len(rows) - sizes.groupby(level=list(range(len(chosen))), dropna=False).max().sum()


def brute_force(rows, columns):
    held = {}
    for length in range(len(columns)):
        for chosen in combinations(sorted(columns), length):
            for dependent in set(columns) - set(chosen):
                implied = any(d == dependent and set(c) < set(chosen) for c, d in held)
                if not implied and 20 * (broken := broken_rows(rows, chosen, dependent)) <= len(rows):
                    held[chosen, dependent] = broken
    return {(",".join(c), d): n for (c, d), n in held.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rules_equal_brute_force(spark, request, tmp_path, tables):
    d = request.getfixturevalue(tables)
    rows = stage_rows(spark, d).select(*column_rules.COLUMNS).toPandas()
    found = publishing.column_rules(spark, d, root=str(tmp_path)).collect()
    expected = brute_force(rows, column_rules.COLUMNS)
    assert expected and {(r.determinants, r.dependent): r.exceptions for r in found} == expected and len(found) == len(expected)
    assert all(r.exception_share == pytest.approx(r.exceptions / len(rows)) for r in found)
    wh = Warehouse(spark, str(tmp_path))
    broken = spark.table(f"{wh.stage_db}.rule_exceptions")
    assert {(r.determinants, r.dependent): r["count"] for r in broken.groupBy("determinants", "dependent").count().collect()} == {
        k: n for k, n in expected.items() if n}


def test_nulls_count_as_a_value(spark):
    rows = spark.createDataFrame([(1, None, "x")] * 30 + [(2, "a", "y")] * 30 + [(3, "a", None), (4, None, "x")], "id int, a string, b string")
    counts = column_rules.value_counts(rows, ["a", "b"])
    rules = column_rules.find_rules(counts, ["a", "b"])
    assert {(r.determinants, r.dependent, r.exceptions) for r in rules} == {(("a",), "b", 1), (("b",), "a", 0)}
    assert [(r.id, r.expected) for r in column_rules.exceptions(rows, counts, rules, ["a", "b"]).collect()] == [(3, "y")]


def test_no_rows(spark):
    rows = spark.createDataFrame([], "a string, b string")
    counts = column_rules.value_counts(rows, ["a", "b"])
    assert column_rules.find_rules(counts, ["a", "b"]) == [] and column_rules.rules_table(counts, []).count() == 0
    assert column_rules.exceptions(rows, counts, [], ["a", "b"]).count() == 0


def test_no_value_combinations_are_broadcast(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "a", "x")] * 30 + [(2, "a", "y")], "id int, a string, b string").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    column_rules.value_counts(rows, ["a", "b"]).write.parquet(f"{tmp_path}/counts")
    counts = spark.read.parquet(f"{tmp_path}/counts")
    broken = column_rules.exceptions(rows, counts, column_rules.find_rules(counts, ["a", "b"]), ["a", "b"])
    assert [(r.id, r.expected) for r in broken.collect()] == [(2, "x")]
    broken.explain()
    assert "Broadcast" not in capsys.readouterr().out
