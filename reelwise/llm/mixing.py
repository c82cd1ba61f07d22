"""Mixing sources to target weights by pivotal rounding.

All documents of a source are wanted equally often, say 1.3 times. The whole
copies are certain; the fraction is rounded at random so that the source still
gives the wanted number of words. Two documents with open fractions are paired
and one gives words to the other until one of them holds none or all of its
own. The one left open goes on to the next pair, along a reduction tree:
about ``FAN`` documents meet in a group, then what is left of ``FAN`` groups,
and so on. Every level is a grouped aggregation over small groups, however
large the source, and a source misses its target by one document at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm.tables import read_corpus, stored, uniform

FAN = 64
MAX_COPIES = 3
_ITEM = ("key", "doc_id", "size", "whole", "mass")


def word_count(text: Column) -> Column:
    """Number of runs without space, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, n_docs, target) for rows of (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the
    total size by weight. A target stops at ``MAX_COPIES`` times its source's
    size and the others share the rest: each gets the smaller of its limit and
    ``level`` times its weight, where one level fits all.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # These windows see one row per source, not per document.
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    limit = MAX_COPIES * F.col("source_size")
    by_limit = Window.orderBy("_fills", "_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = sources.withColumn("_weight", weight).withColumn("_fills", limit / F.col("_weight"))
    # Once the sources with the lowest limits are full, the rest is shared at this level.
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = ranked.withColumn("_level", rest / weights)
    level = F.max(F.when(F.col("_level") <= F.col("_fills"), F.col("_level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(level, F.lit(math.inf)) * F.col("_weight"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def _settled(mass: Column, size: Column) -> Column:
    """``mass`` without the rounding error that keeps it from being nothing or all."""
    return F.when(mass < 1e-9 * size, 0.0).when(mass > (1 - 1e-9) * size, size.cast("double")).otherwise(mass)


def _meet(seed: int):
    """One step of the fold: the open document of the state meets the next one."""

    def step(state: Column, other: Column) -> Column:
        own = state["open"]
        up = F.least(own["size"] - own["mass"], other["mass"])
        down = F.least(own["mass"], other["size"] - other["mass"])
        moved = F.when(uniform(seed, own["key"], other["key"]) * (up + down) < down, up).otherwise(-down)

        def after(moved: Column) -> Column:
            own_mass = _settled(own["mass"] + moved, own["size"])
            one, two = own.withField("mass", own_mass), other.withField("mass", _settled(other["mass"] - moved, other["size"]))
            stays = (own_mass > 0) & (own_mass < own["size"])
            return F.struct(
                F.when(stays, one).otherwise(two).alias("open"),
                F.array_append(state["done"], F.when(stays, two).otherwise(one)).alias("done"),
            )

        return F.transform(F.array(moved), after)[0]

    return step


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns (doc_id, source, size, source_size, target, copies): ``size`` in
    words, the target of the row's source, and 0 to ``MAX_COPIES`` copies. Rows
    without words get none. Null sources form one source. The draw depends on
    ids, sizes and ``seed`` only, so reruns agree; repeated rows are drawn one
    by one.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    targets = stored(source_targets(sizes), "mixing_targets")
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    wanted = F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_COPIES)))
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).where("size > 0").select(
        "t.source", key.alias("key"), "doc_id", "size", F.floor(wanted).alias("whole"),
        ((wanted - F.floor(wanted)) * F.col("size")).alias("mass"),
        F.pmod(key, F.ceil(F.col("n_docs") / FAN)).alias("group"),
    )
    empty = sizes.where("size = 0").select("source", "doc_id", "size", F.lit(0).cast("long").alias("copies"))

    parts = [empty]
    groups = math.ceil(most / FAN)
    while True:
        items = F.sort_array(F.collect_list(F.struct(*_ITEM)))
        first = F.struct(F.col("items")[0].alias("open"), F.filter("items", lambda _: F.lit(False)).alias("done"))
        folded = F.aggregate(F.expr("slice(items, 2, size(items))"), first, _meet(seed))
        met = rows.groupBy("source", "group").agg(items.alias("items")).select("source", "group", folded.alias("met"))
        met = stored(met, "mixing_level")
        copies = (F.col("x.whole") + (F.col("x.mass") > 0).cast("long")).alias("copies")
        done = met.select("source", F.explode("met.done").alias("x"))
        parts.append(done.select("source", "x.doc_id", "x.size", copies))
        rows = met.select("source", "met.open.*", F.floor(F.col("group") / FAN).alias("group"))
        if groups <= 1:
            break
        groups = math.ceil(groups / FAN)
    last = F.col("whole") + (uniform(seed, F.col("key")) * F.col("size") < F.col("mass")).cast("long")
    parts.append(rows.select("source", "doc_id", "size", last.alias("copies")))

    drawn = parts[0]
    for part in parts[1:]:
        drawn = drawn.unionByName(part)
    return drawn.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.source", "d.size", "t.source_size", "t.target", "d.copies"
    )


def repeat_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`mix_sources` takes it.

    Rows that share a ``doc_id`` are all repeated as often as the one taken most.
    """
    copies = mix_sources(docs, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # packed, so that no column can clash with a working name
    taken = rows.alias("r").join(copies.alias("c"), F.expr("r.doc_id <=> c.doc_id"))
    return taken.select("r.row", F.explode(F.sequence(F.lit(1).cast("long"), "c.copies"))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    mixed = mix_sources(read_corpus(spark, data_dir, "documents", "doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"), "source",
    )
