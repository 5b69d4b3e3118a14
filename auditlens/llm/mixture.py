"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has served up to and
including it, divided by the source's weight. Serving all queues in the order
of finish times gives each source words in proportion to its weight, and the
share of a source that runs dry goes to the others by weight. The mix is what
is served until the word budget is used up.

Only DataFrame operations run here, and only numbers are moved: texts are read
once, for their word counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.text import word_count

# Leading bits of the shuffle order that name a slice of a source's queue, so
# that running totals are summed over slices and never over a whole source.
SLICE_BITS = 12


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Weight and target words of each source, from ``source, source_size``.

    Weights go round the sources in code-point order, NULL last. The budget
    is ``share`` of all words; no target exceeds ``repeats`` times its source.
    The common service level is the largest of the levels at which the budget
    runs out when only the sources that run dry earlier are capped.
    """
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight.cast("double")).withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
    everything = Window.partitionBy()
    dry_first = Window.orderBy(F.col("_most") / F.col("weight"), "_rank")
    earlier = dry_first.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    level = (budget - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))) / F.sum("weight").over(
        dry_first.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        capped.withColumn("_budget", budget)
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source", "source_size", "weight",
            F.least("_most", F.col("weight") * F.col("_level")).alias("target"),
            F.col("_budget").alias("budget"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``taken`` is the number of words the mix takes from the document: its size
    times the number of passes, from 0 to ``repeats``, in which it is served
    before the budget ends. Documents are taken whole, so a source ends within
    one document of its target. The order depends on ids alone, so reruns
    agree. NULL sources form one source; NULL and empty texts have size 0 and
    nothing to take; repeated rows are separate documents; an empty table
    gives an empty result.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col)).alias("place"),
    )
    sized = sized.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)).checkpoint()

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, repeats)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("offset"))
    offsets = offsets.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    offsets = offsets.drop("_source").withColumnsRenamed({"source": "_source", "slice": "_slice"})

    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = (
        sized.withColumn("served", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
        .withColumn("served", F.col("served") + F.col("offset"))
        .select("doc_id", "source", "size", "served", "source_size", "weight", "target", "budget")
        .checkpoint()
    )

    def finish(times: int):
        """Sort key of a document's pass number ``times``, counted from 0."""
        done = (F.col("served") + F.lit(times) * F.col("source_size")) / F.col("weight")
        return F.struct(done.alias("time"), F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("none"))

    last = _last_served(
        queue.filter("size > 0").select("size", "budget", F.explode(F.array(*map(finish, range(repeats)))).alias("finish"))
    )
    taken = F.lit(0)
    if last is not None:
        end = F.struct(F.lit(last["time"]).alias("time"), F.lit(last["source"]).alias("source"), F.lit(last["none"]).alias("none"))
        taken = sum(((finish(k) <= end).cast("int") for k in range(repeats)), F.lit(0))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * taken).alias("taken"))


def repeat_by_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, all columns kept.

    Rows that share an id are taken equally often.
    """
    id_col = settings.get("id_col", "doc_id")
    passes = (
        mix_sources(docs, **settings)
        .filter("taken > 0")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("_passes"))
    )
    taken = docs.join(passes, F.col(id_col).eqNullSafe(F.col("_id")))
    return taken.withColumn("_pass", F.explode(F.sequence(F.lit(1), "_passes"))).select(*docs.columns)


def _last_served(passes: DataFrame):
    """Finish key of the last pass that fits the budget, or None.

    The passes are range-sorted over all tasks. Sums per range show in which
    range the budget ends, and only that range is added up row by row. The
    sorted rows are checkpointed, because a range sort that runs twice may
    choose other bounds.
    """
    ranges = passes.repartitionByRange("finish").withColumn("range", F.spark_partition_id()).checkpoint()
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranges.groupBy("range").agg(F.sum("size").alias("words"), F.max("budget").alias("budget"), F.max("finish").alias("last"))
    sums = sums.withColumn("upto", F.sum("words").over(upto))
    full = sums.filter("upto <= budget").agg(F.max(F.struct("range", "upto", "last")).alias("full")).first()["full"]
    ending = sums.filter("upto > budget").agg(F.min("range").alias("range")).first()["range"]
    if ending is None:
        return full and full["last"]
    running = F.sum("size").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0))
    part = ranges.filter(F.col("range") == ending).withColumn("upto", running + F.lit(full["upto"] if full else 0))
    return part.filter("upto <= budget").agg(F.max("finish").alias("last")).first()["last"] or (full and full["last"])
