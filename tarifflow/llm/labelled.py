"""Bounded samples of labelled documents, and the rule that holds documents out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_: Column, parts: int = 5) -> Column:
    """True for the documents kept for evaluation: CRC-32 of the id's text is a multiple of ``parts``."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % parts == 0, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, per_label: int, text_col: str = "text") -> list[tuple[str, object]]:
    """Texts and labels of at most ``per_label`` training documents for each label, chosen by a hash of the id.

    ``labels`` has one row for each labelled document; null labels are left out. Ids are chosen first,
    so that only the chosen texts move.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(F.col(id_col))).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = None
    for (label,) in sorted(known.select("label").distinct().collect()):
        some = known.where(F.col("label") == F.lit(label)).orderBy(F.xxhash64("id"), "id").limit(per_label)
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        return []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    return [(r.text or "", r.label) for r in sorted(rows.collect(), key=lambda r: r.id)]
