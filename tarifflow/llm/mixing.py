"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often. Along the source's
documents the expected copies add up, starting from one random offset, and a
document is taken once for each whole number its share of the sum passes.
Documents stand in order of their size, so a source's taken words come close
to its target even where a few documents hold most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: parts of each source and size class that are numbered on their own
SLOTS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Targets per source (columns source, source_size): shares of the whole by weight, ``most`` times its size at most.

    What sources at their limit leave over goes to the others by weight. With sources in order of
    limit to weight, one running sum shows where the limits end.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = limited.withColumn("level", level).withColumn("free", F.col("limit") / F.col("weight") > F.col("level"))
    level = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(whole)["level"]
    return shared.select("source", "source_size", F.when(F.col("free"), level * F.col("weight")).otherwise(F.col("limit")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Return (id, size, source, source_size, target, copies) for every document.

    Sizes are words. Sources in order of their names (null last) get the weights in turn and share the
    corpus's size by them; none is repeated more than ``most`` times. ``copies`` says how often the mix
    takes the document; the same input and seed give the same copies. A null text has size 0; repeated rows
    are documents of their own. A source without words has target 0 and gives no copies.
    """
    size = word_count(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        size.alias("size"),
        F.xxhash64(id_col, text_col).alias("order"),
    )
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int")).withColumn("slot", F.pmod("order", F.lit(SLOTS)).cast("int"))
    # numbering runs on three levels: within slots, over slots, and over size classes; no task gets a whole source
    part = [F.col("source"), F.col("class"), F.col("slot")]
    rows = rows.repartition(*part)
    counts = rows.groupBy(*part).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    classes = counts.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), list(weights), most)
    earlier = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("source", "class", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("classes_before"))
    classes = classes.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.*", "source_size", "target")
    earlier = Window.partitionBy("source", "class").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = counts.select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slots_before"))
    slots = (
        slots.alias("s")
        .join(classes.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.class") == F.col("c.class")))
        .select("s.*", "classes_before", "source_size", "target")
    )
    number = F.row_number().over(Window.partitionBy(*part).orderBy("size", "order", "id"))
    same = F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.class") == F.col("s.class")) & (F.col("r.slot") == F.col("s.slot"))
    placed = rows.withColumn("number", number).alias("r").join(slots.alias("s"), same).select("r.*", "slots_before", "classes_before", "source_size", "target")
    # offsets in steps of 1/1024 keep whole rates exact in floating point
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1024)) / F.lit(1024.0)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.col("classes_before") + F.col("slots_before") + F.col("number")
    copies = F.floor(rate * place + offset) - F.floor(rate * (place - 1) + offset)
    return placed.select(F.col("id").alias(id_col), F.col("size"), F.col("source"), F.col("source_size"), F.col("target"), copies.cast("long").alias("copies"))
