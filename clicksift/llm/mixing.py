"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.llm.spread import earlier_totals, hash_fraction, join_side, saved


def word_count(text: str) -> Column:
    """Number of words, runs of characters other than ASCII white space, of a
    text; null has none."""
    # One mark per word is left behind, after any white space that leads the text.
    marks = F.ltrim(F.regexp_replace(text, r"\S++\s*+", "x"), F.lit(" \t\n\x0b\x0c\r"))
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str, cycle: Sequence[float]) -> DataFrame:
    """One row per distinct source with the weights of ``cycle`` dealt in
    turn, by code point order of the names, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return (sources.select(source).distinct().withColumn("_place", place)
            .select(source, F.get(weights, F.pmod("_place", F.lit(len(cycle)))).alias("weight")))


def source_targets(docs: DataFrame, weights: DataFrame, source: str, size: str,
                   max_epochs: int, budget: float | None = None) -> DataFrame:
    """Return (source, source_size, target) for every source.

    Targets share ``budget`` (all sizes together if None) in proportion to
    the weights.  No target exceeds ``max_epochs`` times its source's size;
    what is above goes to the others by weight.  Sources reach that ceiling in
    the order of ceiling per weight, so one pass in that order finds them all.
    Sources without a positive weight get nothing.
    """
    same = F.col("s." + source).eqNullSafe(F.col("w." + source))
    sizes = docs.groupBy(source).agg(F.sum(size).alias("source_size"))
    rows = (sizes.alias("s").join(weights.alias("w"), same, "left")
            .select(F.col("s." + source), "source_size",
                    F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(0.0)).alias("_weight"))
            .withColumn("_ceiling", F.when(F.col("_weight") > 0, F.col("source_size").cast("double") * max_epochs)
                        .otherwise(F.lit(0.0)))
            .withColumn("_level", F.try_divide("_ceiling", "_weight")))
    everything = Window.partitionBy()
    so_far = Window.orderBy(F.col("_level").asc_nulls_last(), F.col(source).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0)
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everything).cast("double")
    rows = (rows.withColumn("_budget", total)
            .withColumn("_weight_after", F.sum("_weight").over(everything) - F.sum("_weight").over(so_far))
            .withColumn("_full", F.coalesce(
                F.sum("_ceiling").over(so_far) + F.col("_level") * F.col("_weight_after") <= F.col("_budget"),
                F.lit(False))))
    rest = F.col("_budget") - F.sum(F.when(F.col("_full"), F.col("_ceiling")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    share = F.coalesce(F.try_divide(rest * F.col("_weight"), open_weight), F.lit(0.0))
    return rows.select(source, "source_size",
                       F.when(F.col("_full"), F.col("_ceiling")).otherwise(F.least(share, "_ceiling"))
                       .alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, *, doc_id: str = "doc_id", source: str = "source",
                size: str = "size", max_epochs: int = 3, budget: float | None = None, seed: int = 0) -> DataFrame:
    """Decide how much of each document a weighted mix of the sources takes.

    Adds ``source_size``, ``target`` (of the document's source, in units of
    ``size``) and ``taken``.  Documents of a source are put in the order of a
    hash of their id and ``taken`` follows from the running total of sizes: the
    mix goes over the source as often as its target holds it, then once more
    up to the target, where the last document is cut.  A source's ``taken``
    therefore sums to its target, rounded to a whole number.

    ``weights`` has one row (``source``, ``weight``) per source; null is a
    source of its own.  Sizes are whole numbers, not null.  Documents of size
    0 are never taken.  Rows repeated under one id each count; if the cut falls
    on them, each is cut there.  An empty table an empty mix.  Columns named like an added one are replaced.
    """
    key = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    place = F.struct(hash_fraction(F.lit(seed), F.col(doc_id)).alias("hash"), F.col(doc_id).alias("id"),
                     F.col(size).alias("size"))
    sizes = saved(docs.select(key.alias("_source"), place.alias("_place"), F.col(size).alias("_size"), source))
    targets = (source_targets(sizes, weights, source, "_size", max_epochs, budget)
               .withColumn("_source", key).drop(source)
               .withColumn("_wanted", F.round("target").cast("long"))
               .withColumn("_epochs", F.coalesce(F.floor(F.try_divide("_wanted", "source_size")), F.lit(0)).cast("long"))
               .withColumn("_rest", F.col("_wanted") - F.col("_epochs") * F.col("source_size")))
    targets = join_side(targets)
    before = earlier_totals(sizes.select("_source", "_place", "_size"), "_source", F.col("_place.hash"), ["_place"],
                            "_size", "_before", sizes.count())
    cut = (before.join(targets.select("_source", "_rest"), "_source")
           .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_size") >= F.col("_rest")))
           .groupBy("_source").agg(F.min("_place").alias("_cut"),
                                   F.min(F.col("_rest") - F.col("_before")).alias("_part")))
    # One row per source; the documents themselves stay where they are.
    plan = join_side(targets.drop("_wanted", "_rest").join(cut, "_source", "left"))
    last = F.when(place < F.col("_cut"), F.col(size)).when(place == F.col("_cut"), F.col("_part")).otherwise(0)
    return (docs.drop("source_size", "target", "taken").withColumn("_source", key).join(plan, "_source")
            .withColumn("taken", (F.col("_epochs") * F.col(size) + last).cast("long"))
            .drop("_source", "_epochs", "_cut", "_part"))


def repeat_texts(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """The mix as text: every document once for each whole time that it is
    taken, and once more cut after its last word taken, if any are left."""
    times = F.ceil(F.try_divide("taken", size)).cast("int")
    words = F.least(F.col(size), F.col("taken") - (F.col("_time") - 1) * F.col(size)).cast("int")
    begun = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"\s*\S+"), F.lit(0)), F.lit(1), words), "")
    return (mixed.where("taken > 0").withColumn("_time", F.explode(F.sequence(F.lit(1), times)))
            .withColumn(text, F.when(words < F.col(size), begun).otherwise(F.col(text))).drop("_time"))
