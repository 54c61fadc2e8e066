"""Assign records to weighted shards by rendezvous hashing, and number them within each shard.

Each shard draws a score from the record's key alone, and the best score wins. A new shard can
only win records for itself, so growing from n to n + 1 equal shards moves about 1 / (n + 1) of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import stored


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number 0 to len(weights) - 1 for a key; each gets a share of keys in proportion to its
    weight, and a weight of 0 takes none. The key counts as text; null is a key like any other."""
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    text = F.coalesce(key.cast("string"), F.lit("\0"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
            scores.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(records: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the records of each shard from 0 without gaps. The input is stored first: each stored
    piece is numbered on its own and continues after the pieces before it, so that no task holds a
    whole shard or all repeats of a key."""
    place = "__place"
    rows = stored(records.withColumn(place, F.monotonically_increasing_id()), "sharding")
    piece = F.shiftright(place, 33).alias("__piece")
    counts = rows.groupBy(piece, F.col(shard).alias("__shard")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__piece", "__shard", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__piece", shard).orderBy(place)
    numbered = rows.withColumn("__piece", piece).withColumn("__inside", F.row_number().over(inside) - 1)
    joined = numbered.join(offsets, (numbered["__piece"] == offsets["__piece"]) & (numbered[shard] == offsets["__shard"]))
    return joined.select(*[numbered[c] for c in records.columns],
                         (F.col("__before") + F.col("__inside")).cast("long").alias(slot))
