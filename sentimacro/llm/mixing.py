"""Mixing sources to target weights by Poisson replication.

A source's target weight gives the mean number of times each of its documents
should occur.  A document's own count inverts the Poisson distribution of
that mean at a uniform number hashed from the document and a seed, so it is the same in every
run and needs no coordination.  Documents are repeated by their counts and
dealt out in the order of another hash, which is a global shuffle.

Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimacro.session import staged

#: Exponent that turns a source's share of characters into its default target weight:
#: 1 keeps the corpus as it is, 0 makes all sources equal.
TEMPERATURE = 0.7
#: Up to this many sources are broadcast: a few hundred bytes each.
MOST_BROADCAST = 50_000


def uniform(seed: int, *columns: str) -> Column:
    """A number in (0, 1) from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / F.lit(float(1 << 53))


def poisson_bounds(rate: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, as far as they differ from 1.

    Terms are summed from logarithms, so high rates do not underflow.
    """
    last = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    zero = F.struct((-rate).alias("term"), F.array(F.exp(-rate)).alias("sums"))

    def add(so_far: Column, k: Column) -> Column:
        term = so_far["term"] + F.log(rate / k)
        return F.struct(term.alias("term"), F.array_append(
            so_far["sums"], F.element_at(so_far["sums"], -1) + F.exp(term)).alias("sums"))

    return (F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), zero, add, lambda end: end["sums"]))
            .otherwise(F.array(F.lit(1.0))))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 temperature: float = TEMPERATURE) -> DataFrame:
    """Mean repetitions per source that bring the corpus to its target weights.

    Sizes are characters of all texts, and the total stays as it is.  ``weights`` names
    target weights in any unit; sources it leaves out get none.  Without it a
    source's weight is its share to the power ``temperature``.  A null source is one of its own.
    """
    size = F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.when(F.col("size") > 0, F.pow("size", F.lit(temperature)))
                                    .otherwise(0.0))
    else:
        named = F.lit(0.0)
        for source, weight in weights.items():
            named = F.when(F.col("source") == source, F.lit(float(weight))).otherwise(named)
        weighted = sizes.withColumn("weight", F.when(F.col("size") > 0, named).otherwise(0.0))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    totals = weighted.withColumns({"all_size": F.sum("size").over(everything),
                                   "all_weight": F.sum("weight").over(everything)})
    rate = F.expr("try_divide(all_size * weight, all_weight * size)")
    return totals.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17,
                temperature: float = TEMPERATURE) -> DataFrame:
    """``docs`` with every row repeated to its source's target weight, globally shuffled.

    ``copy`` counts a row's repetitions from 1 and replaces a column of that name.  Equal rows get
    equal counts.  A row may get none: its count is random with the source's mean.  An empty corpus
    stays empty, and sources without any text leave the mix.
    """
    docs = docs.drop("copy")
    rates = staged(source_rates(docs, weights, temperature), "source-rates")
    bounds = rates.select(F.col("source").alias("_source"), poisson_bounds(F.col("rate")).alias("_bounds"))
    # A few sources go to all tasks; texts are then shuffled only once, into their new order.
    if rates.count() <= MOST_BROADCAST:
        bounds = F.broadcast(bounds)
    drawn = (docs.withColumn("_u", uniform(seed, "doc_id", "text"))
             .join(bounds, F.col("source").eqNullSafe(F.col("_source"))))
    count = F.size(F.filter("_bounds", lambda bound: bound < F.col("_u")))
    repeated = (drawn.withColumn("_n", count).where("_n > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
                .withColumn("_turn", F.xxhash64(F.lit(seed + 1), "doc_id", "copy")))
    return (repeated.repartition("_turn").sortWithinPartitions("_turn")
            .select(*docs.columns, "copy"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by softened source shares: small sources count for more."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
