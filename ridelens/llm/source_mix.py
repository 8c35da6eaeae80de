"""Interleaving sources to target weights with a proportionate-fair schedule.

Each source is cut into blocks of about equal size. Block k of a source with weight w
is released at slot k / w and due at slot (k + 1) / w. Serving the released block with
the earliest deadline first meets every deadline, so at any point of the output each
source that still has blocks is less than one block away from its target share.

The schedule covers the whole run. Blocks of a source that runs out leave their slots empty,
and the others keep their order. It takes one step for each block, and a step looks at each
source once. All of it is built-in DataFrame functions; no row is dropped or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.sources.storage import work_root

#: Weights are whole numbers of this unit, so that releases and deadlines are exact.
UNITS = 1 << 38
#: Steps whose slots are collected in one array; arrays are copied as they grow.
STEPS = 500


def source_targets(docs: DataFrame, weights: Mapping[str, float] | None, exponent: float, block_size: int, source: str, size: str) -> DataFrame:
    """Number of blocks and target of each source: (source, blocks, late, units).

    Sources without a target weight are `late`: they follow when all others are through, mixed by size.
    `units` is the weight among the sources that are as late.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.greatest(F.coalesce(size, F.lit(0)), F.lit(1))).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size"), F.lit(exponent))
    else:
        known = [F.try_element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), "source")] if weights else []
        weight = F.coalesce(*known, F.lit(0.0)).cast("double")
    sizes = sizes.withColumn("weight", weight).withColumn("late", ~(F.col("weight") > 0))
    sizes = sizes.withColumn("weight", F.when(F.col("late"), F.col("size").cast("double")).otherwise(F.col("weight")))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("late"))
    units = F.greatest(F.round(share * UNITS).cast("long"), F.lit(1))
    return sizes.select("source", F.ceil(F.col("size") / block_size).alias("blocks"), "late", units.alias("units"))


def _deadline_first(lanes: Column, total: Column, steps: Column) -> Column:
    """Each block's lane number and slot, as arrays of up to `STEPS` blocks, in the order in which they are served.

    `lanes` is an array with each lane's `blocks` and `units`; `total` is the sum of the units.
    """
    whole = lambda a, b: F.call_function("div", a, b)

    def waiting(lane: Column, number: Column, taken: Column) -> Column:
        """The lane's next block; null if it has none left."""
        release, due = whole(taken * total, lane.units), whole((taken + 1) * total + lane.units - 1, lane.units)
        return F.when(taken < lane.blocks, F.struct(due.alias("due"), number.alias("lane"), release.alias("release"), taken.alias("taken")))

    def serve(state: Column, _: Column) -> Column:
        slot = F.greatest(state.slot, F.array_min(F.transform(state.next, lambda b: b.release)))
        # Structs keep what is worked out once from being worked out again for each lane.
        chosen = lambda at: F.array_min(F.transform(state.next, lambda b: F.when(b.release <= at, b)))
        picked = F.transform(F.array(slot), lambda at: F.struct(at.alias("slot"), chosen(at).alias("block")))
        return F.get(F.transform(picked, lambda p: F.struct(
            (p.slot + 1).alias("slot"),
            F.transform(state.next, lambda b, i: F.when(i == p.block.lane, waiting(F.get(lanes, i), i, p.block.taken + 1)).otherwise(b)).alias("next"),
            F.concat(state.served, F.array(F.struct(p.block.lane.alias("lane"), p.block.taken.alias("block"), p.slot.alias("slot")))).alias("served"),
        )), F.lit(0))

    none = F.array().cast("array<struct<lane:int,block:bigint,slot:bigint>>")

    def serve_some(state: Column, begin: Column) -> Column:
        start = F.struct(state.slot.alias("slot"), state.next.alias("next"), none.alias("served"))
        some = F.aggregate(F.sequence(begin, F.least(begin + STEPS, steps) - 1), start, serve)
        return F.get(F.transform(F.array(some), lambda s: F.struct(
            s.slot.alias("slot"), s.next.alias("next"), F.concat(state.served, F.array(s.served)).alias("served"))), F.lit(0))

    first = F.transform(lanes, lambda lane, i: waiting(lane, i, F.lit(0).cast("long")))
    start = F.struct(F.lit(0).cast("long").alias("slot"), first.alias("next"), F.array().cast("array<array<struct<lane:int,block:bigint,slot:bigint>>>").alias("served"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), steps - 1, F.lit(STEPS).cast("long")), start, serve_some, lambda state: state.served)


def block_schedule(targets: DataFrame) -> DataFrame:
    """Slot of each block of each source: (source, block, slot)."""
    lane = F.struct("source", "blocks", "units")
    listed = targets.groupBy("late").agg(F.array_sort(F.collect_list(lane)).alias("lanes"), F.sum("units").alias("total"), F.sum("blocks").alias("steps"))
    served = listed.select("late", "lanes", F.explode(_deadline_first(F.col("lanes"), F.col("total"), F.col("steps"))).alias("some"))
    served = served.select("late", "lanes", F.explode("some").alias("one"))
    served = served.select("late", F.get("lanes", F.col("one.lane")).source.alias("source"), "one.block", "one.slot").checkpoint()
    ends = served.filter("NOT late").agg(F.coalesce(F.max("slot") + 1, F.lit(0)).alias("end"))
    slot = F.col("slot") + F.when(F.col("late"), F.col("end")).otherwise(0)
    return served.crossJoin(F.broadcast(ends)).select("source", "block", slot.alias("slot"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    block_size: int = 250_000,
    source: str = "source",
    size: str = "n_chars",
    key: str = "doc_id",
) -> DataFrame:
    """`docs` with the `block` of its source that each row belongs to, and that block's `slot`.

    Ordered by `slot` the rows are mixed to the target weights. `weights` gives each source's
    target; sources it leaves out come after all others. Without `weights` a source's target is its
    size to the power `exponent`, which lifts small sources; rows without a source count as one.
    Blocks hold about `block_size` of `size` each; rows are dealt to them by a hash of `key`, so a
    source of any size is spread evenly. Columns named `block` or `slot` are replaced.
    """
    work_root(docs.sparkSession)
    targets = source_targets(docs, weights, exponent, block_size, source, size).checkpoint()
    schedule = block_schedule(targets).withColumnsRenamed({"source": "__of", "block": "__nth", "slot": "__slot"})
    targets = targets.select(F.col("source").alias("__source"), F.col("blocks").alias("__blocks"))
    row = docs.drop("block", "slot").join(F.broadcast(targets) if fits_broadcast(targets) else targets, F.col(source).eqNullSafe(F.col("__source")), "left")
    row = row.withColumn("block", F.pmod(F.xxhash64(key, F.lit(7)), F.col("__blocks")))
    place = F.col(source).eqNullSafe(F.col("__of")) & (F.col("block") == F.col("__nth"))
    row = row.join(F.broadcast(schedule) if fits_broadcast(schedule) else schedule, place, "left")
    return row.select(*[c for c in docs.columns if c not in ("block", "slot")], "block", F.col("__slot").alias("slot"))
