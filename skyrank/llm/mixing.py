"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as the mix may use them. A document's virtual finish time is the size of
everything up to it in its queue, divided by the source's target. All queues
together, in order of finish time, are the mix; it ends when its total size is
used up, at which time each source has given its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.sources.workspace import stage

#: A source's shuffled order, and the finish times up to 1, are summed in so many steps.
STEPS_BITS = 12
STEPS = 1 << STEPS_BITS
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """``source, source_size, target`` of every source.

    The total of all sizes is shared by weight. No target exceeds
    ``max_repeats`` times its source's size: sources are taken in order of how
    soon they reach that bound, and those that do leave the rest to the others.
    Sources without a positive weight get nothing. One row a source.
    """
    whole, before = Window.partitionBy(), Window.orderBy("reached", "source").rowsBetween(Window.unboundedPreceding, -1)
    known = weights.where("weight > 0").select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("weighed")), "left").select(
        "source", "source_size", "weight", (F.lit(max_repeats) * F.col("source_size")).cast("double").alias("bound")
    )
    total = F.sum("source_size").over(whole)
    shared = rows.withColumn("total", total).where("weight is not null").withColumn("reached", F.col("bound") / F.col("weight"))
    rest = F.col("total") - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = shared.withColumn("level", rest / left)
    level = F.min(F.when(F.col("reached") > F.col("level"), F.struct("reached", "source", "level"))).over(whole)["level"]
    target = F.least("bound", F.coalesce(F.col("weight") * level, F.col("bound")))
    unweighted = rows.where("weight is null").select("source", "source_size", F.lit(0.0).alias("target"))
    return shared.select("source", "source_size", target.alias("target")).union(unweighted)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
    max_repeats: int = 3,
) -> DataFrame:
    """``row, size, source_size, target, first_finish, copies`` for every row of ``docs``.

    ``row`` is the original row as a struct, so that its columns can have any
    name. ``copies`` says how often the mix takes it, from none to
    ``max_repeats``. ``weights`` has ``source`` and ``weight``; null is a source like
    any other. ``size`` counts the words of ``text`` unless given. The mix is as
    large as all documents together, less what no weighted source can give.
    The order within a source depends on the ids alone, so runs agree.
    Documents of size zero are taken as often as their neighbours in the queue.

    A source's running size is put together from the sums of shuffled slices
    and the running sum within a slice, so that no source is ordered as a whole.
    """
    size = word_count(F.col("text")) if size is None else size
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source_column).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit("mix"), id_column).alias("place"),
        F.col(id_column).alias("tie"),
    ).withColumn("slice", F.shiftrightunsigned("place", 64 - STEPS_BITS))
    slices = stage(keyed.groupBy("source", "slice").agg(F.sum("size").alias("sum")), "slices")
    sizes = slices.groupBy("source").agg(F.sum("sum").alias("source_size"))
    targets = stage(source_targets(sizes, weights, max_repeats), "targets")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("sum").over(earlier), F.lit(0))).drop("sum")
    starts = starts.select(F.col("source").alias("of"), F.col("slice").alias("in"), "start")
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "slice").orderBy("place", "tie", "size")
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def queued(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("sum", F.sum("size").over(within))
        rows = rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
        return rows.withColumn("upto", F.col("start") + F.col("sum"))

    def finish(turn: Column) -> Column:
        """Null for sources that give nothing."""
        return F.try_divide(turn * F.col("source_size") + F.col("upto"), F.col("target"))

    turns = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    queue = stage(queued(keyed.drop("row")).select("size", F.explode(F.transform(turns, finish)).alias("finish")), "queue")
    end = _end_of_mix(queue.where("finish is not null"), targets)
    taken = F.size(F.filter(turns, lambda turn: finish(turn) <= F.lit(end)))
    return queued(keyed).select("row", "size", "source_size", "target", finish(F.lit(0)).alias("first_finish"), taken.alias("copies"))


def _end_of_mix(queue: DataFrame, targets: DataFrame) -> float:
    """The last finish time at which the mix is not yet larger than the sum of the targets."""
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    # Later documents share one step: by time 2 every source has given its target, but for its last document.
    step = F.least(F.floor(F.col("finish") * STEPS), F.lit(2 * STEPS)).alias("step")
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # 2 * STEPS rows at most
    steps = queue.groupBy(step).agg(F.sum("size").alias("sum"), F.max("finish").alias("last"))
    steps = steps.withColumn("upto", F.sum("sum").over(upto))
    # The targets' sum has rounding errors.
    over = steps.where(F.col("upto") > total + 0.5).orderBy("step").first()
    if over is None:
        return queue.agg(F.max("finish")).first()[0] or 0.0
    before = over["upto"] - over["sum"]
    inside = queue.where(step == over["step"]).groupBy("finish").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = inside.withColumn("upto", running + before).where(F.col("upto") <= total + 0.5).agg(F.max("finish")).first()[0]
    return last if last is not None else over["step"] / STEPS - 1e-12


def mixed(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as planned, in order of their finish times."""
    plan = plan_mix(docs, weights, **settings).where("copies > 0")
    turn = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn")
    rows = plan.select("row", turn, "first_finish", "source_size", "target")
    finish = F.col("first_finish") + F.col("turn") * F.col("source_size") / F.col("target")
    return rows.select("row", finish.alias("finish")).orderBy("finish").select("row.*")
