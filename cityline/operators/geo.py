"""Spatial reports: grid densities, repeats at one point, near-duplicate clusters, zones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline.llm.common import stored

EARTH_RADIUS_M = 6_371_008.8


def _geocoded(stage: DataFrame) -> DataFrame:
    """Rows whose coordinates are not the (0, 0) placeholder of an ungeocoded request."""
    return stage.filter(~((F.col("location_lat") == 0.0) & (F.col("location_long") == 0.0)))


def map_cells(stage: DataFrame, *columns: F.Column | str, cells_per_degree: int = 100) -> DataFrame:
    """Each geocoded row's map cell (0.01 degree by default) and the given columns."""
    return _geocoded(stage).select(
        F.floor(F.col("location_lat") * cells_per_degree).cast("long").alias("cell_lat"),
        F.floor(F.col("location_long") * cells_per_degree).cast("long").alias("cell_long"), *columns)


def geo_grid_density(stage: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Rows per map cell (0.01 degree by default) and the cell's most common type."""
    cells = map_cells(stage, "type_desc", cells_per_degree=cells_per_degree)
    by_type = cells.groupBy("cell_lat", "cell_long", "type_desc").agg(F.count(F.lit(1)).alias("n"))
    cell = Window.partitionBy("cell_lat", "cell_long")
    ranked = (by_type.withColumn("requests", F.sum("n").over(cell))
              .withColumn("pos", F.row_number().over(cell.orderBy(F.col("n").desc(), F.col("type_desc").asc()))))
    return ranked.filter(F.col("pos") == 1).select(
        "cell_lat", "cell_long", "requests", F.col("type_desc").alias("top_type"), F.col("n").alias("top_type_requests"))


def _micros(col: str) -> F.Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of any zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")


def repeat_requests_same_place(stage: DataFrame, within_days: int = 30) -> DataFrame:
    """Rows with an earlier row of the same type at exactly the same point within ``within_days``.

    The predecessor is the latest strictly earlier row (ties: greatest request id). Rows are
    grouped by (type, point, creation day): the predecessor is either an earlier row of the same
    day, found by a window over that day's rows, or the last row of the most recent earlier day,
    found by a window over one aggregated row per (type, point, day). Neither window sees more
    than one day of one point's rows, so even a point holding a large share of all requests is
    spread over as many tasks as it has days.
    """
    key = ["type_desc", "location_lat", "location_long"]
    rows = (_geocoded(stage).select("request_id", *key, "created_date")
            .withColumn("t", _micros("created_date")).withColumn("day", F.to_date("created_date")))
    last_of_day = (rows.groupBy(*key, "day").agg(F.max(F.struct("t", "created_date", "request_id")).alias("last"))
                   .withColumn("prev_day_last", F.lag("last").over(Window.partitionBy(*key).orderBy("day")))
                   .select(*key, "day", "prev_day_last"))
    same_day = Window.partitionBy(*key, "day").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    with_prev = rows.withColumn("same_day_prev", F.max(F.struct("t", "created_date", "request_id")).over(same_day))
    joined = with_prev.join(last_of_day, key + ["day"], "left")
    prev = F.coalesce(F.col("same_day_prev"), F.col("prev_day_last"))
    limit = within_days * 86_400 * 1_000_000
    out = (joined.withColumn("p", prev)
           .filter(F.col("p").isNotNull() & (F.col("t") - F.col("p.t") <= limit)))
    return out.select("request_id", "type_desc", "created_date",
                      F.col("p.request_id").alias("previous_request_id"),
                      F.col("p.created_date").alias("previous_created_date"),
                      F.floor((F.col("t") - F.col("p.t")) / 3_600_000_000).cast("long").alias("gap_hours"))


def haversine_m(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def location_clusters_kmeans(stage: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each geocoded stage row to one of ``k`` service zones by k-means on its position.

    Spark ML's k-means (k-means|| initialisation, distributed Lloyd iterations) works on
    (latitude, longitude scaled by cos(mean latitude)) so that distances are roughly metric. Each
    row gets its zone and the zone's centre and size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = _geocoded(stage).select("request_id", "type_desc", "created_date", "location_lat", "location_long")
    mean_lat = pts.agg(F.avg("location_lat")).first()[0] or 0.0
    scale = math.cos(math.radians(mean_lat))
    feats = VectorAssembler(inputCols=["y", "x"], outputCol="features").transform(
        pts.withColumn("y", F.col("location_lat")).withColumn("x", F.col("location_long") * scale))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="zone").fit(feats)
    centres = [(i, float(c[0]), float(c[1]) / scale) for i, c in enumerate(model.clusterCenters())]
    centre_df = stage.sparkSession.createDataFrame(centres, "zone int, zone_lat double, zone_long double")
    assigned = model.transform(feats).select("request_id", "type_desc", "created_date", "location_lat",
                                             "location_long", F.col("zone").cast("int").alias("zone"))
    sizes = assigned.groupBy("zone").agg(F.count(F.lit(1)).alias("zone_requests"))
    return assigned.join(F.broadcast(centre_df), "zone").join(sizes, "zone").select(
        "request_id", "type_desc", "created_date", "location_lat", "location_long", "zone", "zone_lat",
        "zone_long", "zone_requests",
        haversine_m(F.col("location_lat"), F.col("location_long"), F.col("zone_lat"), F.col("zone_long"))
        .alias("distance_to_centre_m"))


DAY_US = 86_400 * 1_000_000


def _edge_fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list with the least node of its component.

    Alternates the large-star and small-star operations (Kiveris et al., 2014) until the edge
    set stops changing; each round is a few aggregations and joins, and converges in a
    logarithmic number of rounds even on long chains. Node values may be any orderable type
    (here structs whose first field is the request id). Each round's edges are stored in
    the shared work folder, which cuts the lineage, survives lost executors and frees the round's
    shuffle files: they would add up over many rounds. The joins are merge joins: broadcasts would send the edges through Spark's driver in every round.
    Returns (node, label) for every node that has an edge.
    """
    e = edges.select("u", "v").filter(F.col("u") != F.col("v"))
    previous = None
    while True:
        # Large star: connect every larger neighbour of u to the least of u's neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        e = (both.join(low.hint("merge"), "u").filter(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: connect u and its smaller neighbours to the least of them.
        orient = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
        low = orient.groupBy("u").agg(F.min("v").alias("m"))
        spokes = orient.join(low.hint("merge"), "u").select(F.col("v").alias("u"), "m")
        e = (spokes.unionByName(low.select("u", "m"))
             .filter(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct())
        e = stored(e)
        current = _edge_fingerprint(e)
        if current == previous:
            break
        previous = current
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    parent = e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("p")).groupBy("node").agg(
        F.min("p").alias("label"))
    return nodes.join(parent.hint("merge"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def duplicate_request_clusters(stage: DataFrame, max_metres: float = 100.0, max_hours: float = 24.0) -> DataFrame:
    """Likely duplicate reports: same type, within ``max_metres`` and ``max_hours``, linked
    transitively; one row per node in a cluster of two or more.

    Nodes of one (type, point) inside one 24-hour bucket are all within 24 hours of each other,
    so only the buckets are linked, each with a short id, its least node and its first and last
    time. Links come from a join over a grid of ``max_metres`` cells and adjacent time buckets;
    each candidate pair is confirmed with the great-circle distance and, for adjacent buckets, the
    gap between the earlier bucket's last time and the later bucket's first. A bucket looks at
    half of its neighbours, as the other half look at it. Buckets and links are stored once. All joins
    are merge joins, since each side grows with the requests and none should be broadcast.
    """
    window_us = int(max_hours * 3600 * 1_000_000)
    cols = ["request_id", "type_desc", "created_date", "location_lat", "location_long"]
    point = ["type_desc", "location_lat", "location_long", "tb"]
    nodes = (_geocoded(stage).select(*cols).distinct()
             .withColumn("t", _micros("created_date"))
             .withColumn("tb", F.floor(F.col("t") / window_us)))
    buckets = (nodes.groupBy(*point)
               .agg(F.min("request_id").alias("least_request"), F.count(F.lit(1)).alias("n"), F.min("t").alias("t_min"), F.max("t").alias("t_max"))
               .withColumn("id", F.monotonically_increasing_id()).checkpoint())

    deg = max_metres / (EARTH_RADIUS_M * math.pi / 180.0)
    max_abs_lat = buckets.agg(F.max(F.abs("location_lat"))).first()[0] or 0.0
    cos_min = max(math.cos(math.radians(min(abs(max_abs_lat) + deg, 89.0))), 1e-6)
    cells = (buckets.withColumn("cy", F.floor(F.col("location_lat") / deg))
             .withColumn("cx", F.floor(F.col("location_long") * cos_min / deg)))
    steps = [(dt, dy, dx) for dt in (-1, 0, 1) for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dt, dy, dx) >= (0, 0, 0)]
    offsets = F.array(*[F.struct(F.lit(dt).alias("dt"), F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dt, dy, dx in steps])
    probe = (cells.withColumn("o", F.explode(offsets))
             .select("type_desc", (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cx") + F.col("o.dx")).alias("cx"),
                     (F.col("tb") + F.col("o.dt")).alias("tb"), (F.col("o") == F.struct(F.lit(0), F.lit(0), F.lit(0))).alias("same_cell"),
                     F.col("id").alias("id_b"), F.col("t_min").alias("t_min_b"), F.col("t_max").alias("t_max_b"),
                     F.col("location_lat").alias("lat_b"), F.col("location_long").alias("long_b")))
    pairs = cells.join(probe.hint("merge"), ["type_desc", "cy", "cx", "tb"]).filter(~F.col("same_cell") | (F.col("id") < F.col("id_b")))
    gap_ok = F.greatest("t_min", "t_min_b") - F.least("t_max", "t_max_b") <= window_us
    near = haversine_m(F.col("location_lat"), F.col("location_long"), F.col("lat_b"), F.col("long_b")) <= max_metres
    links = pairs.filter(near & gap_ok).select(F.col("id").alias("u"), F.col("id_b").alias("v")).checkpoint()

    labels = connected_components(links).withColumnRenamed("node", "id")
    labelled = buckets.join(labels.hint("merge"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    # Sizes by aggregation joined back on the label (not a window per cluster), so one giant
    # cluster is counted with a partial combine and its rows stay spread over tasks.
    clusters = (labelled.groupBy("label").agg(F.min("least_request").alias("cluster_id"), F.sum("n").cast("long").alias("cluster_size"))
                .filter(F.col("cluster_size") >= 2))
    clustered = labelled.join(clusters.hint("merge"), "label").select(*point, "cluster_id", "cluster_size")
    return nodes.join(clustered.hint("merge"), point).select(*cols, "cluster_id", "cluster_size")


# Reference statements in DuckDB SQL over a ``stage`` relation, written independently of the
# DataFrame code above and used to test it.
GEO_GRID_DENSITY_SQL = """
WITH c AS (
  SELECT CAST(floor(location_lat * 100) AS BIGINT) AS cell_lat, CAST(floor(location_long * 100) AS BIGINT) AS cell_long,
         type_desc, count(*) AS n
  FROM stage WHERE NOT (location_lat = 0.0 AND location_long = 0.0) GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY cell_lat, cell_long) AS requests,
         row_number() OVER (PARTITION BY cell_lat, cell_long ORDER BY n DESC, type_desc ASC) AS pos
  FROM c
)
SELECT cell_lat, cell_long, CAST(requests AS BIGINT) AS requests, type_desc AS top_type, n AS top_type_requests
FROM r WHERE pos = 1"""

REPEAT_REQUESTS_SAME_PLACE_SQL = """
WITH s AS (SELECT request_id, type_desc, created_date, location_lat, location_long FROM stage
           WHERE NOT (location_lat = 0.0 AND location_long = 0.0)),
p AS (
  SELECT a.request_id, a.type_desc, a.created_date, b.request_id AS previous_request_id,
         b.created_date AS previous_created_date,
         row_number() OVER (PARTITION BY a.request_id, a.type_desc, a.created_date, a.location_lat, a.location_long
                            ORDER BY b.created_date DESC, b.request_id DESC) AS rn
  FROM s a JOIN s b ON a.type_desc = b.type_desc AND a.location_lat = b.location_lat
    AND a.location_long = b.location_long AND b.created_date < a.created_date
    AND b.created_date >= a.created_date - INTERVAL 30 DAY
)
SELECT p.request_id, p.type_desc, p.created_date, previous_request_id, previous_created_date,
       CAST(floor(epoch_us(p.created_date - previous_created_date) / 3600000000) AS BIGINT) AS gap_hours
FROM p JOIN s USING (request_id, type_desc, created_date)
WHERE rn = 1"""

DUPLICATE_REQUEST_CLUSTERS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT request_id, type_desc, created_date, location_lat, location_long FROM stage
  WHERE NOT (location_lat = 0.0 AND location_long = 0.0)
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY request_id, type_desc, created_date, location_lat, location_long) AS id FROM nodes
), edges AS (
  SELECT a.id AS a, b.id AS b FROM numbered a JOIN numbered b
    ON a.type_desc = b.type_desc AND a.id <> b.id
   AND b.created_date BETWEEN a.created_date - INTERVAL 24 HOUR AND a.created_date + INTERVAL 24 HOUR
  WHERE 2 * 6371008.8 * asin(least(1.0, sqrt(
          pow(sin((radians(b.location_lat) - radians(a.location_lat)) / 2), 2)
          + cos(radians(a.location_lat)) * cos(radians(b.location_lat))
            * pow(sin((radians(b.location_long) - radians(a.location_long)) / 2), 2)))) <= 100
), reach(node, label) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
), comp AS (
  SELECT node, min(label) AS label FROM reach GROUP BY node
), sized AS (
  SELECT node, label, count(*) OVER (PARTITION BY label) AS cluster_size FROM comp
)
SELECT n.request_id, n.type_desc, n.created_date, n.location_lat, n.location_long,
       c.request_id AS cluster_id, CAST(s.cluster_size AS BIGINT) AS cluster_size
FROM sized s JOIN numbered n ON n.id = s.node JOIN numbered c ON c.id = s.label
WHERE s.cluster_size >= 2"""
