"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is taken a whole number of times for certain,
and once more with the inclusion probability that is left over. Which documents get that extra
copy is decided by Pareto order sampling: each has a uniform number u and an inclusion
probability p, documents are ranked by the odds of u divided by the odds of p, and the lowest
ranks are taken until the source's target is met. The sample's size is thus fixed, while
documents of higher priority are taken more often.

The source that holds most rows is never sorted in one task: ranks are counted in fine
buckets, running sums over the buckets find the one where the target is met, and only that
bucket is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityline.llm.common import WORD, free_name, read_table, stored

RANK_BUCKETS = 4096


def source_targets(sizes: DataFrame, total_share: float, cap: float, weights: list[float]) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of ``total_share`` times all sizes.

    Sources in code-point order (null last) take the weights in turn. A target stops at ``cap``
    times its source's size and what is over goes to the others by weight, until none is above.
    This has a closed form: with sources in order of cap per weight, the first ones are full and
    the rest share what is left.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("full", cap * F.col("source_size"))
    fill = everything.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = ((total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levelled = weighted.withColumn("level", level)
    # The water level is that of the first source that it does not fill.
    water = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)
    return levelled.withColumn("water", water["level"]).select(
        "source", "source_size", F.when(F.col("water").isNull(), F.col("full"))
        .otherwise(F.least("full", F.col("water") * F.col("weight"))).alias("target"))


def _pareto_rank(p: Column, *key: Column) -> Column:
    """Random odds divided by inclusion odds; the random number is a hash, so reruns agree."""
    u = (F.pmod(F.xxhash64(F.lit(1_618_033), *key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (u / (1 - u)) / (p / (1 - p))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", priority: str | None = None,
        total_share: float = 1.5, cap: float = 2.0, weights: tuple[float, ...] = (3.0, 1.0, 2.0), whole_rows: bool = False) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies, source) of every row of ``docs``.

    ``size`` is the number of words, ``taken`` that number times the copies in the mix. With a
    ``priority`` column (null and negative count as 0), a document's expected copies are in
    proportion to it, or nearly so where the cap leaves less room. Null texts have size 0 and
    are never taken. Null sources form one source. Repeated rows are sampled together or apart,
    each counted once. An empty table gives an empty result. ``whole_rows`` adds all columns of
    ``docs`` as the struct ``row``.
    """
    own = [F.struct(*docs.columns).alias("row")] if whole_rows else []
    wish = F.greatest(F.coalesce(F.col(priority).cast("double"), F.lit(0.0)), F.lit(0.0)) if priority else F.lit(1.0)
    sized = stored(docs.select(*own, F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), wish.alias("wish"),
                        F.xxhash64(F.col(text)).alias("content"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("wish")).alias("wished"),
                                      F.max("wish").alias("top_wish"))
    plan = source_targets(sums.select("source", "source_size"), total_share, cap, list(weights))
    plan = plan.join(sums.select(F.col("source").alias("s"), "wished", "top_wish"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = stored(plan.withColumnRenamed("source", "s"))

    # Copies differ in proportion to priority, or by as much as the cap allows; their mean is the source's rate.
    rate, mean = F.col("target") / F.col("source_size"), F.col("wished") / F.col("source_size")
    spread = F.when(F.col("top_wish") > mean, F.least(rate, (cap - rate) / (F.col("top_wish") / mean - 1))).otherwise(0.0)
    expected = F.when(F.col("source_size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(cap), rate + F.coalesce(
        spread * (F.col("wish") / mean - 1), F.lit(0.0))))).otherwise(0.0)
    base = (sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("expected", expected).withColumn("whole", F.floor("expected"))
            .withColumn("p", F.greatest(F.least(F.col("expected") - F.col("whole"), F.lit(1 - 1e-9)), F.lit(1e-9)))
            .withColumn("rank", _pareto_rank(F.col("p"), F.col("doc_id"), F.col("content")))
            # Odds from 0 to infinity, evenly spread over the buckets.
            .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS))
            # Another copy must fit under the cap.
            .withColumn("can", (F.col("size") > 0) & (F.col("whole") + 1 <= cap)))
    extra = F.when(F.col("can"), F.col("size")).otherwise(0)
    buckets = base.groupBy("source", "bucket").agg(F.sum(extra).alias("extra"), F.sum(F.col("size") * F.col("whole")).alias("sure"),
                                                   F.first("target").alias("target"))
    per_source = Window.partitionBy("source")
    running = per_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The bucket in which each source meets its target, what is taken before it, and what is to be taken in all.
    cuts = (buckets.withColumn("left", F.col("target") - F.sum("sure").over(per_source))
            .withColumn("before", F.coalesce(F.sum("extra").over(running), F.lit(0)))
            .groupBy(F.col("source").alias("s"))
            .agg(F.min(F.when(F.col("before") + F.col("extra") > F.col("left"), F.struct("bucket", "before"))).alias("cut"), F.first("left").alias("left")))
    placed = base.join(stored(cuts), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    columns = ["doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"),
               F.col("copies").cast("int").alias("copies"), "source", *(["row"] if whole_rows else [])]
    inside = F.col("cut").isNull() | (F.col("bucket") < F.col("cut.bucket"))
    split = F.coalesce(F.col("bucket") == F.col("cut.bucket"), F.lit(False))
    clear = placed.where(~split).withColumn("copies", F.col("whole") + (F.col("can") & inside).cast("int"))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "content").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = F.col("cut.before") + F.coalesce(F.sum(extra).over(in_order), F.lit(0))
    # The document at the target is taken if that brings the total nearer to it.
    edge = placed.where(split).withColumn("copies", F.col("whole") + (
        F.col("can") & (taken_before + F.col("size") / 2 <= F.col("left"))).cast("int"))
    return clear.select(*columns).unionByName(edge.select(*columns))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are in the mix, with how often each is (``copies``, or that name with underscores if taken)."""
    return mix(docs, whole_rows=True, **options).where("copies > 0").select("row.*", F.col("copies").alias(free_name(docs, "copies")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words: sources weigh 3, 1, 2 in turn, none above twice its size."""
    return mix(read_table(spark, tables_dir, "documents"))
