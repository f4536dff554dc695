"""Mix sources to target weights with Pareto order sampling, in DataFrame operations only.

A source's target in words says how many copies each of its documents should get
on average. The whole copies are certain. For the fraction, every document draws
the odds of a repeatable random number, divided by the odds of its own fraction;
the documents with the smallest ranks get one more copy, until the source has the
words it still lacked. That fixes the size of the sample, which independent draws
would not, while each document keeps its own inclusion probability.

The decision for a source is two numbers (its copies and the last rank taken), so
documents are never sorted or shuffled as a whole: ranks are counted in bins, and
only the bin where a source's sample ends is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.functions.joins import sized_broadcast
from faregate.session import shared_root
from faregate.sources.landed import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# A source's ranks fall in so many bins; one task orders the rows of one bin.
RANK_BINS = 4096
_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{_SPACE}]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """A target for each source (columns source, source_size): its weight's share of all words, at most
    ``most_copies`` times its size, the excess shared again by weight.

    Works on one row per source, in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * float(most_copies)
    weighed = sizes.withColumn("n", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    )
    # Sources reach their caps in the order of cap to weight. The level is what a unit of weight gets
    # once all sources before this one are held at their caps.
    from_first = Window.orderBy(cap / F.col("weight"), "n")
    before = F.coalesce(F.sum(cap).over(from_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(from_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / weight_left)
    fits = F.when(F.col("level") <= cap / F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target")
    )


def _facts(documents: DataFrame, appeal: Column | None, seed: int) -> list[Column]:
    """What a document's copies depend on, besides its source's plan."""
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return [
        word_count(F.col("text")).alias("size"),
        ((F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53)).alias("draw"),
        F.coalesce(F.lit(1.0) if appeal is None else appeal.cast("double"), F.lit(1.0)).alias("appeal"),
    ]


def _expected(most_copies: int) -> Column:
    """Copies that a document should get on average."""
    return F.least(F.lit(float(most_copies)), F.coalesce(F.col("copies_each") * F.col("appeal"), F.lit(0.0)))


def _rank(most_copies: int) -> Column:
    """The document's place in its source's sample, from 0 to 1: odds drawn over odds of inclusion, o, as o / (1 + o).

    Documents that already have every copy allowed have no place.
    """
    expected = _expected(most_copies)
    part = expected - F.floor(expected)
    drawn, included = F.col("draw") * (1 - part), part * (1 - F.col("draw"))
    return F.when(expected < most_copies, drawn / (drawn + included))


def plan_mix(facts: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source: source_size, target, copies_each and last_rank, the largest rank that gets one more copy."""
    sizes = facts.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.try_divide(F.sum(F.col("size") * F.col("appeal")), F.sum("size")).alias("mean_appeal")
    )
    plan = source_targets(sizes, weights, most_copies).join(
        sizes.select(F.col("source").alias("s"), "mean_appeal"), F.col("source").eqNullSafe(F.col("s"))
    ).select("source", "source_size", "target", (F.try_divide("target", "source_size") / F.col("mean_appeal")).alias("copies_each"))
    plan = plan.checkpoint()
    ranked = _with_plan(facts, plan).select(
        "source", "target", "size", _rank(most_copies).alias("rank"), (F.floor(_expected(most_copies)) * F.col("size")).alias("certain")
    ).withColumn("bin", F.coalesce(F.least(F.floor(F.col("rank") * RANK_BINS), F.lit(RANK_BINS - 1)), F.lit(-1)))
    bins = ranked.groupBy("source", "bin").agg(
        F.first("target").alias("target"), F.sum("certain").alias("certain"), F.sum(F.when(F.col("bin") >= 0, F.col("size"))).alias("words")
    )
    source = Window.partitionBy("source")
    lacking = F.col("target") - F.sum("certain").over(source)
    upto = F.coalesce(F.sum("words").over(source.orderBy("bin")), F.lit(0))
    ends = (
        bins.select("source", "bin", lacking.alias("lacking"), (upto - F.coalesce("words", F.lit(0))).alias("before"), upto.alias("upto"))
        .where("bin >= 0 AND before < lacking")
        .groupBy("source")
        .agg(F.max("bin").alias("end_bin"), F.max_by(F.col("lacking") - F.col("before"), "bin").alias("rest"))
    )
    ends = ends.withColumnRenamed("source", "s").checkpoint()
    last = ranked.join(sized_broadcast(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("end_bin")))
    taken = F.sum("size").over(source.orderBy("rank")) - F.col("size") / 2
    cuts = (
        last.withColumn("taken", taken)
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken") <= F.col("rest"), F.col("rank"))).alias("in_bin"), (F.max("end_bin") / RANK_BINS).alias("below"))
        # When not even the bin's first document is near enough, all ranks below the bin are taken.
        .select(F.col("source").alias("s"), F.coalesce("in_bin", F.col("below") - 2.0**-53).alias("last_rank"))
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").checkpoint()


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    sources = plan.withColumnRenamed("source", "plan_source")
    return rows.join(sized_broadcast(sources), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    appeal: Column | None = None,
    seed: int = 7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """How often the mix takes each document (columns doc_id, text, source): size, source_size, target, copies.

    Sources in code-point order, null last, get ``weights`` in turn, repeating.
    ``appeal`` is a positive preference between the documents of one source, such
    as a quality score; null counts as 1. ``keep`` names the columns to return as
    well. A document without words has size 0 and costs nothing; a source that
    has only such documents gets no copies. Rows with the same
    doc_id and text get the same number of copies. Reruns give the same mix.
    """
    shared_root(documents.sparkSession)
    facts = _facts(documents, appeal, seed)
    narrow = documents.select("source", *facts).checkpoint()
    plan = plan_mix(narrow, weights, most_copies)
    kept = F.struct(*[documents[c] for c in keep]).alias("kept")
    rows = _with_plan(documents.select(kept, "source", *facts), plan)
    extra = F.coalesce((_rank(most_copies) <= F.col("last_rank")).cast("int"), F.lit(0))
    return rows.select("kept.*", "size", "source_size", "target", (F.floor(_expected(most_copies)) + extra).cast("int").alias("copies"))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
