"""Mixing sources to target weights by weighted fair queueing.

Every source has a weight; together they share the words of the whole corpus.
A source can be repeated, but no more than ``max_repeats`` times, and what it
cannot fill goes to the others by weight. Each document of a source, in a
shuffled order, gets a virtual finish time: the words of its source up to and
including it, divided by the target of the source. Sorting all documents by
finish time interleaves the sources in the wanted proportions, also within
any stretch of the mix, and the mix ends where its budget is used up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.llm.common import WORD, materialise, running_totals

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``target`` of each ``source`` (one row each, with ``source_size``), which add up to all sizes.

    Weights go round the sources in code point order, null last. The share of
    a source is its weight times one level, or its cap if that is less. With
    the sources in order of cap by weight, the level follows if all before
    one are at their caps; the true level is the largest of these.
    """
    ordered = running_totals(sizes.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], {"place": "one"})
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int")).cast("long")
    weighed = ordered.select("source", "source_size", weight.alias("weight"), (max_repeats * F.col("source_size")).alias("cap"))
    by_cap = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    capped = running_totals(weighed, by_cap, {"caps": "cap", "weights": "weight"})
    whole = sizes.agg(F.sum("source_size").alias("_all")).crossJoin(weighed.agg(F.sum("weight").alias("_weights")))  # one row
    level = capped.crossJoin(F.broadcast(whole)).agg(
        F.max((F.col("_all") - F.col("caps") + F.col("cap")) / (F.col("_weights") - F.col("weights") + F.col("weight"))).alias("_level")
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.col("_level"))
    return weighed.crossJoin(F.broadcast(level)).select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3, seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts the words of ``text`` (null: none) and ``taken`` those the
    mix takes, repeats counted. Documents are taken whole. The order depends
    only on ``seed``, ids and sizes, so reruns agree. A null source is a
    source like any other. Rows that repeat a ``doc_id`` count one by one;
    documents without words are in the mix once for each pass that reaches them.
    Rows without a ``doc_id`` are shuffled by their text. Columns named in
    ``keep`` are in the result too, others are ignored; an empty table gives an
    empty mix.
    """
    shuffle = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed))).alias("_shuffle")
    counted = materialise(docs.select("doc_id", *keep, "source", shuffle, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = materialise(source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "targets")
    shuffled = [F.col("source").asc_nulls_last(), F.col("_shuffle"), F.col("doc_id"), F.col("size"), *map(F.col, keep)]
    queued = running_totals(counted.withColumn("one", F.lit(1)), shuffled, {"through": "size", "row": "one"})

    # The total before a source is where its own queue begins.
    sources = running_totals(targets, [F.col("source").asc_nulls_last()], {"until": "source_size"})
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", (F.col("until") - F.col("source_size")).alias("before"))
    queued = queued.join(sources, F.col("source").eqNullSafe(F.col("_source")))

    # A source without words has no target and is passed once.
    needed = F.coalesce(F.ceil(F.try_divide("target", "source_size")), F.lit(1))
    passes = F.sequence(F.lit(0), F.greatest(F.lit(1), F.least(F.lit(max_repeats), needed)).cast("int") - 1)
    each = queued.withColumn("pass", F.explode(passes))
    finish = F.coalesce(F.try_divide(F.col("pass") * F.col("source_size") + F.col("through") - F.col("before"), F.col("target")), F.lit(0.0))
    each = each.select("row", "doc_id", *keep, "size", "source_size", "target", "pass", finish.alias("finish"))
    served = running_totals(each, [F.col("finish"), F.xxhash64("doc_id", "pass"), F.col("row"), F.col("pass")], {"served": "size"})
    budget = F.broadcast(targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget")))
    within = (F.col("served") <= F.col("budget")).cast("int")
    copies = served.crossJoin(budget).groupBy("row", "doc_id", *keep, "size", "source_size", "target").agg(F.sum(within).alias("copies"))
    return copies.drop("row").withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: ``docs`` with all columns, each row as often as the mix takes it, with or without a ``doc_id``.

    Rows read from files are told apart by file and place, which hold on every
    read; other rows are written first.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")]
    try:
        keyed = docs.select(F.struct("*").alias("_row"), *place)
    except AnalysisException:  # no files behind these rows
        keyed = materialise(docs, "unmixed").select(F.struct("*").alias("_row"), *place)
    copies = mix_sources(keyed.select("_row.doc_id", "_row.source", "_row.text", "_file", "_place"), weights, max_repeats, seed, ("_file", "_place"))
    taken = copies.where("copies > 0").select("_file", "_place", F.col("copies").cast("int").alias("_copies"))
    return keyed.join(taken, ["_file", "_place"]).select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
