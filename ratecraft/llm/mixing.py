"""Mix the documents of many sources so that each source gets its target share of words.

Every source gets a word budget from its weight. Its documents are put in a random order
that depends only on their ids, a running total of words is taken along that order, and
the order is cut where the budget is reached. A source with a budget above its size is
taken whole as many times as fit before the cut applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import inputs

#: A word is a run of characters other than the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20_011


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add inclusive running totals of ``values`` over the whole table in ``order``.

    The rows are sorted into ranges, the ranges are written once so that their borders
    stay fixed, and each range adds up its rows on top of the total of the ranges before
    it. Only one row per range ever meets in one task. ``order`` must tell any two rows
    apart that are not interchangeable.
    """
    keys = [f"__order_{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, keys)],
                      *[v.cast("double" if "double" in name else "bigint").alias(f"__value_{name}")
                        for name, v in values.items()])
    ranged = inputs.stored(keyed.repartitionByRange(*keys).withColumn("__range", F.spark_partition_id()),
                           "ranges")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("__range").agg(*[F.sum(f"__value_{n}").alias(f"__sum_{n}") for n in values])
    starts = sums.select("__range", *[F.coalesce(F.sum(f"__sum_{n}").over(before), F.lit(0))
                                      .alias(f"__start_{n}") for n in values])
    within = (Window.partitionBy("__range").orderBy(*keys)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = ranged.select("*", *[F.sum(f"__value_{n}").over(within).alias(f"__within_{n}") for n in values])
    # One row per range: the number of shuffle partitions bounds the broadcast side.
    return summed.join(F.broadcast(starts), "__range").select(
        *df.columns, *[(F.col(f"__start_{n}") + F.col(f"__within_{n}")).alias(n) for n in values])


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give the sources the weights of ``cycle`` in turn, by code point, null last."""
    ranked = running_totals(sources, [F.col("source").isNull(), F.col("source")], {"place": F.lit(1)})
    weights = F.array(*[F.lit(w) for w in cycle])
    slot = F.pmod(F.col("place") - 1, F.lit(len(cycle))).cast("int")
    return ranked.withColumn("weight", F.get(weights, slot)).drop("place")


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the words of all sources by weight, none above ``max_repeats`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``. What a source
    cannot take goes to the others by weight, again and again until none is above its
    limit. In the end every source below its limit gets the same number of words per unit
    of weight. Going through the sources by size per weight, that rate is the largest of
    (words left / weight left), so running totals replace the repeated sharing.
    """
    ratio = F.try_divide(F.col("source_size"), F.col("weight"))
    ranked = running_totals(sources, [ratio.isNull(), ratio, F.col("source").isNull(), F.col("source")],
                            {"size_to_here": F.col("source_size"), "weight_to_here": F.col("weight")})
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("all_size"),
                        F.coalesce(F.sum("weight"), F.lit(0)).alias("all_weight"))
    left = ranked.crossJoin(F.broadcast(total)).select(
        (F.col("all_size") - max_repeats * (F.col("size_to_here") - F.col("source_size"))).alias("words"),
        (F.col("all_weight") - F.col("weight_to_here") + F.col("weight")).alias("weight"))
    rate = left.agg(F.coalesce(F.max(F.try_divide("words", "weight")), F.lit(0.0)).alias("rate"))
    return sources.crossJoin(F.broadcast(rate)).withColumn(
        "target", F.least(F.col("rate") * F.col("weight"),
                          (max_repeats * F.col("source_size")).cast("double"))).drop("rate")


def order_key(seed: int) -> Column:
    """A random place for each document that depends only on its id, its text and ``seed``."""
    return F.struct(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")).alias("hash"), "doc_id")


def source_cuts(sizes: DataFrame, cycle: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source: its size, target, how often all of it is taken, and the cut.

    Documents up to the cut in key order are taken once more. The document at the cut is
    in if that brings the source closer to its target, so a source misses its target by
    at most half a document.
    """
    by_source = [F.col("source").isNull(), F.col("source")]
    sources = inputs.stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = source_targets(cycled_weights(sources, cycle), max_repeats)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    # The sources lie one after another in the common order of all documents.
    placed = inputs.stored(
        running_totals(targets, by_source, {"source_end": F.col("source_size")})
        .withColumn("whole", whole.cast("int"))
        .withColumnRenamed("source", "of"), "targets")
    ordered = running_totals(sizes, [*by_source, F.col("key")], {"end": F.col("size")})
    middle = F.col("end") - F.col("source_end") + F.col("source_size") - F.col("size") / 2
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    taken = F.when((budget > 0) & (middle <= budget), F.col("key"))
    cuts = (ordered.join(placed, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of", "source_size", "target", "whole").agg(F.max(taken).alias("cut")))
    return inputs.stored(cuts, "cuts")


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Say how often each document goes into the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per row of ``docs``:
    doc_id, source, size (words), source_size, target, copies and taken (= size * copies).

    A null source is a source of its own. Null and empty texts have size 0. Rows repeated
    with the same id and text are taken equally often. An empty table gives an empty result.
    """
    sizes = inputs.stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                      order_key(seed).alias("key")), "sizes")
    return _with_copies(sizes, source_cuts(sizes, cycle, max_repeats)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE,
                    max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` says.

    Texts stay where they are; only one row per source is joined to them.
    """
    sizes = inputs.stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                      order_key(seed).alias("key")), "sizes")
    row = docs.select(F.struct(*docs.columns).alias("row"), "source", order_key(seed).alias("key"))
    return (_with_copies(row, source_cuts(sizes, cycle, max_repeats)).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def _with_copies(df: DataFrame, cuts: DataFrame) -> DataFrame:
    once_more = F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("int")
    return (df.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("whole") + once_more))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix weighted by source."""
    return mix_sources(inputs.read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
