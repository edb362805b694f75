"""Repair of request places: missing coordinates, and standard names for unknown cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions.lookups import Lookup

PLANE = ("location_x", "location_y")
MAP = ("location_lat", "location_long")

#: Places whose coordinates correlate more closely than this lie on one line, which fixes no plane.
LEAST_SPREAD = 1e-12


def _missing(column: str) -> Column:
    """NULL or NaN; map coordinates are also missing where both are zero."""
    blank = F.col(column).isNull() | F.isnan(column)
    if column in MAP:
        return blank | F.coalesce((F.col(MAP[0]) == 0.0) & (F.col(MAP[1]) == 0.0), F.lit(False))
    return blank


def _fitted(target: str, pair: tuple[str, str], s: Row) -> Column | None:
    """The least-squares plane of ``target`` over ``pair``, from means and covariances; None if they fix none."""
    a, b = pair
    spread = s[f"{a}*{a}"] and s[f"{b}*{b}"] and s[f"{a}*{a}"] * s[f"{b}*{b}"] - s[f"{a}*{b}"] ** 2
    if not spread or not spread > LEAST_SPREAD * s[f"{a}*{a}"] * s[f"{b}*{b}"]:
        return None
    by_a = (s[f"{a}*{target}"] * s[f"{b}*{b}"] - s[f"{b}*{target}"] * s[f"{a}*{b}"]) / spread
    by_b = (s[f"{b}*{target}"] * s[f"{a}*{a}"] - s[f"{a}*{target}"] * s[f"{a}*{b}"]) / spread
    return F.lit(s[target]) + by_a * (F.col(a) - s[a]) + by_b * (F.col(b) - s[b])


def restore_missing_coordinates(raw: DataFrame) -> DataFrame:
    """Raw rows with missing map or plane coordinates computed from the other pair, where that is whole.

    State-plane and map coordinates of one city are nearly linear in each other, so planes fitted
    to the rows that have all four give the missing ones. ``restored`` names the columns filled in.
    One aggregated row of means and covariances reaches the driver.
    """
    names = [*PLANE, *MAP]
    facts = [F.avg(c).alias(c) for c in names]
    facts += [F.covar_pop(a, b).alias(f"{a}*{b}") for pair in (PLANE, MAP) for a in pair for b in names]
    complete = raw.filter(~(_missing(PLANE[0]) | _missing(PLANE[1]) | _missing(MAP[0]) | _missing(MAP[1])))
    s = complete.agg(*facts).first()
    values, marks = {}, []
    for targets, pair in ((PLANE, MAP), (MAP, PLANE)):
        for target in targets:
            plane = _fitted(target, pair, s)
            fill = _missing(target) & ~_missing(pair[0]) & ~_missing(pair[1]) if plane is not None else F.lit(False)
            values[target] = F.when(fill, plane if plane is not None else F.col(target)).otherwise(F.col(target))
            marks.append(F.when(fill, F.lit(target)))
    restored = F.filter(F.array(*marks), lambda name: name.isNotNull()).alias("restored")
    return raw.select(*[values.get(c, F.col(c)).alias(c) for c in schemas.RAW_COLUMNS], restored)


def propose_city_aliases(stage: DataFrame, city_map: Lookup) -> DataFrame:
    """For every stage city that isn't a known one: the known city spelled most like it, and the one around it.

    ``place_city`` is voted for by the value's requests: each names the known city with most requests
    in its ZIP code, if there is one. Ties go to the city first in order. Requests are counted per
    city and ZIP code first, so only distinct pairs are joined. The known cities, a list kept by
    hand, become part of the plan.
    """
    known = sorted(r[0] for r in city_map.table.select("target_value").distinct().collect())
    counts = stage.groupBy("location_city", "location_zip_code").agg(F.count(F.lit(1)).alias("n"))
    local = (counts.filter(F.col("location_city").isin(known)).groupBy("location_zip_code")
             .agg(F.min(F.struct(-F.col("n"), "location_city")).alias("most"))
             .select("location_zip_code", F.col("most.location_city").alias("place")))
    votes = (counts.filter(~F.col("location_city").isin(known)).join(local, "location_zip_code", "left")
             .groupBy("location_city", "place").agg(F.sum("n").alias("n")))
    values = votes.groupBy("location_city").agg(
        F.sum("n").alias("requests"),
        F.min(F.when(F.col("place").isNotNull(), F.struct(-F.col("n"), "place"))).alias("most"))
    plain = F.lower(F.trim("location_city"))
    near = F.array_min(F.transform(
        F.array(*[F.lit(c) for c in known]).cast("array<string>"),
        lambda city: F.struct(F.levenshtein(plain, F.lower(F.trim(city))).alias("edits"), city.alias("city"))))
    return values.withColumn("near", near).select(
        "location_city", "requests", F.col("near.city").alias("spelling_city"), F.col("near.edits").alias("edit_distance"),
        F.col("most.place").alias("place_city"))


def _plane_sql(target: str, a: str, b: str) -> str:
    spread = f"(var_pop({a}) * var_pop({b}) - covar_pop({a}, {b}) ** 2)"
    by_a = f"(covar_pop({a}, {target}) * var_pop({b}) - covar_pop({b}, {target}) * covar_pop({a}, {b})) / {spread}"
    by_b = f"(covar_pop({b}, {target}) * var_pop({a}) - covar_pop({a}, {target}) * covar_pop({a}, {b})) / {spread}"
    return (f"CASE WHEN {spread} > 1e-12 * var_pop({a}) * var_pop({b}) THEN "
            f"{{'a': {by_a}, 'b': {by_b}, 'c': avg({target}) - {by_a} * avg({a}) - {by_b} * avg({b})}} END AS {target}")


# Reference statement in DuckDB SQL. NaN is tested through its text form, as in the stage statement.
_PRESENT_SQL = "({0} IS NOT NULL AND CAST({0} AS VARCHAR) NOT IN ('nan', '-nan'))"
_PLANES_SQL = ", ".join(_plane_sql(t, *pair) for targets, pair in ((PLANE, MAP), (MAP, PLANE)) for t in targets)


def _filled_sql(target: str, a: str, b: str, other: str) -> str:
    return (f"CASE WHEN NOT has_{target} AND {other} AND p.{target} IS NOT NULL "
            f"THEN p.{target}.a * r.{a} + p.{target}.b * r.{b} + p.{target}.c ELSE r.{target} END AS {target}")


RESTORE_MISSING_COORDINATES_SQL = f"""
WITH r AS (
  SELECT *, {_PRESENT_SQL.format("location_x")} AS has_location_x, {_PRESENT_SQL.format("location_y")} AS has_location_y,
         coalesce(location_lat = 0 AND location_long = 0, false) AS at_zero,
         {_PRESENT_SQL.format("location_lat")} AND NOT at_zero AS has_location_lat,
         {_PRESENT_SQL.format("location_long")} AND NOT at_zero AS has_location_long
  FROM raw_requests
), p AS (
  SELECT {_PLANES_SQL}
  FROM r WHERE has_location_x AND has_location_y AND has_location_lat AND has_location_long
)
SELECT {", ".join("r." + c for c in schemas.RAW_COLUMNS[:10])},
       {_filled_sql("location_x", *MAP, "has_location_lat AND has_location_long")},
       {_filled_sql("location_y", *MAP, "has_location_lat AND has_location_long")},
       {_filled_sql("location_lat", *PLANE, "has_location_x AND has_location_y")},
       {_filled_sql("location_long", *PLANE, "has_location_x AND has_location_y")},
       list_filter([
         CASE WHEN NOT has_location_x AND has_location_lat AND has_location_long AND p.location_x IS NOT NULL THEN 'location_x' END,
         CASE WHEN NOT has_location_y AND has_location_lat AND has_location_long AND p.location_y IS NOT NULL THEN 'location_y' END,
         CASE WHEN NOT has_location_lat AND has_location_x AND has_location_y AND p.location_lat IS NOT NULL THEN 'location_lat' END,
         CASE WHEN NOT has_location_long AND has_location_x AND has_location_y AND p.location_long IS NOT NULL THEN 'location_long' END
       ], lambda name: name IS NOT NULL) AS restored
FROM r, p"""
