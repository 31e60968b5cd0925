"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source's budget is met by taking all of its
documents a whole number of times and those below a hash threshold once more,
so larger budgets take supersets of what smaller ones take. The threshold is
found from sums of sizes by source and hash bucket: the bucket in which the
running sum meets the budget is split into finer buckets, and so on, while the
documents themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.operators.joins import broadcast_if_small
from quarry.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words to take, as a share of all words.
SHARE = 1.5
#: How often a document is taken at most.
MOST_REPEATS = 2
#: Bits of the hash that each refinement adds, and the number of refinements.
BUCKET_BITS, LEVELS = 12, 4
HASH_BITS = BUCKET_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab, line and page breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash() -> Column:
    """A fixed place for each document in the order in which a mix takes them."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Targets share the budget by weight. Where one is above what the source can
    give, it stops there and the others share the excess by weight. A source
    stops when its limit per weight is below the common level, so in the order
    of that ratio the stopped sources come first.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(most_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("level", level)
    ratio = F.col("most") / F.col("weight")
    open_level = -F.min(F.when(ratio >= F.col("level"), F.struct(ratio, -F.col("level")))).over(everything)["col2"]
    return levelled.select(
        "source", "source_size", F.least("most", F.coalesce(F.col("weight") * open_level, F.col("most"))).alias("target")
    )


def source_thresholds(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """How often each source's documents are taken.

    ``sized`` has ``source``, ``size`` and ``hash`` (see :func:`document_hash`).
    Returns one row per source: ``source``, ``source_size``, ``target``,
    ``whole`` (times that all documents are taken) and ``threshold`` (documents
    with a lower hash are taken once more). The words taken differ from the
    target by half the size of the documents that share one hash at most.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = source_targets(totals, weights, share, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    state = state.withColumn("whole", whole).withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))).withColumn("prefix", F.lit(0).cast("long"))
    for level in range(LEVELS):
        state = stored(state, "mix-thresholds")
        bucket = F.shiftright("hash", HASH_BITS - BUCKET_BITS * (level + 1))
        chosen = state.select(F.col("source").alias("s"), "prefix")
        inside = sized.join(broadcast_if_small(chosen), F.col("source").eqNullSafe(F.col("s")) & (F.shiftright(bucket, BUCKET_BITS) == F.col("prefix")))
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("in_bucket"))
        running = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket"))
        last = level == LEVELS - 1
        reach = F.col("running") - (F.col("in_bucket") / 2 if last else 0)
        sums = sums.withColumn("running", running).join(state.select(F.col("source").alias("s"), "missing"), F.col("source").eqNullSafe(F.col("s")))
        fits = reach <= F.col("missing")
        after = F.max(F.when(fits, F.col("bucket") + 1))
        # The next refinement splits the first bucket that is too large, which need not follow the last one that fits.
        split = after if last else F.coalesce(F.min(F.when(~fits, F.col("bucket"))), after)
        taken = sums.groupBy("s").agg(F.max(F.when(fits, F.col("running"))).alias("below"), split.alias("next"))
        state = state.join(taken, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "whole",
            (F.col("missing") - F.coalesce("below", F.lit(0))).alias("missing"),
            F.coalesce("next", F.shiftleft("prefix", BUCKET_BITS)).alias("prefix"),
        )
    return stored(state.select("source", "source_size", "target", "whole", F.col("prefix").alias("threshold")), "mix-thresholds")


def with_repeats(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Adds ``repeats``, how often the mix takes the document, and the source's
    ``source_size`` and ``target``. ``docs`` has ``source`` and ``hash``."""
    source = thresholds.withColumnRenamed("source", "threshold_source")
    joined = docs.join(broadcast_if_small(source), docs["source"].eqNullSafe(source["threshold_source"]))
    repeats = F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long")
    return joined.withColumn("repeats", repeats).drop("threshold_source", "whole", "threshold")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``hash`` of each document."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash().alias("hash")), "mix-sizes")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Returns the columns of ``docs``. A null source is a source of its own; null
    and empty texts have size 0; repeated rows are taken alike, and the same
    table always gives the same mix. An empty table gives an empty mix.
    """
    thresholds = source_thresholds(sized_documents(docs), weights, share, most_repeats)
    names = docs.columns
    rows = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), "source", document_hash().alias("hash"))
    taken = with_repeats(rows, thresholds).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select("row.*")


def mixed_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    sized = sized_documents(read_table(spark, base_dir, "documents"))
    mix = with_repeats(sized, source_thresholds(sized))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
