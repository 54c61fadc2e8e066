"""Group documents whose sets of word shingles are nearly equal.

Documents with equal sets are one node from the start. Bands of MinHash values propose the rest: the
members of a bucket do not meet in pairs, but all meet one central document of their group. Two of them that are still
apart then can only be linked if they share one of their rarest differences from that centre, or if the sizes allow
it without; these meet in smaller buckets, a few leaders at a time, until every such link is tested or
already implied.

A proposed pair is first judged on its MinHash values, a batch at a time: it is dropped as soon as
the posterior probability of reaching the similarity falls below a chosen miss rate. The
similarity of the rest is computed on the full sets.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lookups import broadcast_bounded
from .batches import map_texts, stored
from .components import connected_components
from .words import NON_SPACE, mix, shingle_sets, split_words

#: With 36 bands of 5 values a pair of similarity 0.8 shares no bucket once in 1.6 million cases.
BANDS, ROWS = 36, 5
_HASHES = BANDS * ROWS
_MULTIPLIERS = (mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (mix(np.arange(1001, 1001 + _HASHES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """180 MinHash values of a set of 64-bit shingles."""
    low = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(values), 1024):
        np.minimum(low, ((values[a : a + 1024, None] ^ _MASKS) * _MULTIPLIERS).min(axis=0), out=low)
    return low


def _bands(signature: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


@lru_cache(maxsize=8)
def least_matches(similarity: float, miss: float, batch: int = 20) -> list[tuple[int, int]]:
    """For each number of compared values, how many must agree for a pair to stay: with fewer, the
    posterior probability that its similarity reaches the limit, under a uniform prior, is below `miss`."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(batch, _HASHES + 1, batch):
        for matches in range(n + 1):
            weight = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                break
        out.append((n, matches))
    return out


def _profile(batch: pa.RecordBatch, size: int) -> dict:
    sets = shingle_sets(split_words(batch.column("text"), NON_SPACE), size)
    # Two independent sums over the set make equal keys of different sets practically impossible.
    return {"id": batch.column("id"), "n": [len(s) for s in sets],
            "low": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "high": [int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
            "bands": [_bands(minhash(s)).view(np.int64) if len(s) else None for s in sets]}


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return left.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").select("a", "b", "of_a", "of_b")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Of the pairs (a, b), those whose full sets are similar enough."""
    stages = least_matches(percent / 100, miss)

    def similar(x: np.ndarray, y: np.ndarray, known: dict) -> bool:
        agree = known[x.tobytes()] == known[y.tobytes()]
        if any(np.count_nonzero(agree[:n]) < least for n, least in stages):
            return False
        merged = np.sort(np.concatenate((x, y)))
        common = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * common >= percent * (len(merged) - common)

    def check(batches):
        for batch in batches:
            known, keep = {}, []
            for a, b in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                raw = a.as_buffer().to_pybytes(), b.as_buffer().to_pybytes()
                for r in raw:
                    if r not in known:
                        known[r] = minhash(np.frombuffer(r, np.uint64))
                keep.append(similar(*(np.frombuffer(r, np.uint64) for r in raw), known))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return _with_sets(pairs, sets).mapInArrow(check, f"a {kind}, b {kind}")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For pairs (a, b): how many shingles they share, those that only b has, and the complements of those that only a has."""

    def compare(batches):
        for batch in batches:
            shared, own, lost = [], [], []
            for a, b in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                extra = np.setdiff1d(b, a, assume_unique=True)
                shared.append(len(b) - len(extra)), own.append(extra.view(np.int64))
                lost.append(~np.setdiff1d(a, b, assume_unique=True).view(np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (own, lost)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), *lists],
                                             names=["a", "b", "shared", "extra", "missing"])

    kind = pairs.schema["a"].dataType.simpleString()
    return _with_sets(pairs, sets).mapInArrow(compare, f"a {kind}, b {kind}, shared long, extra array<long>, missing array<long>")


def _centred(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Replace the leader a of each group (a, b) by the member with the fewest differences from all the others.

    A member's sum of differences is that of a, less one for each member that shares a difference from a
    with it, plus one for each that doesn't.
    """
    odd = stored(_differences(met, sets).select("a", "b", F.explode(F.concat("extra", "missing")).alias("s")), "near-duplicates")
    gain = (odd.groupBy("a", "s").agg(F.count("*").alias("having")).join(met.groupBy("a").agg(F.count("*").alias("members")), "a")
            .select("a", "s", (2 * F.col("having") - F.col("members")).alias("gain")))
    best = (odd.join(gain, ["a", "s"]).groupBy("a", "b").agg(F.sum("gain").alias("gain"))
            .groupBy("a").agg(F.max(F.struct("gain", "b")).alias("best")))
    centres = stored(best.select("a", F.when(F.col("best.gain") > 0, F.col("best.b")).otherwise(F.col("a")).alias("centre")), "near-duplicates")
    every = met.join(centres, "a").select("centre", "b").unionByName(centres.select("centre", F.col("a").alias("b")))
    return every.where("centre <> b").select(F.col("centre").alias("a"), "b").distinct()


def _finer(met: DataFrame, labels: DataFrame, sets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Buckets for what may still be linked after members b of a group have met its leader a.

    Let x and y have met leader a. If x and y share no shingle that a lacks,
    all they share is also in a, so x can only be similar to y if both overlaps with a are large enough for
    the two sizes. All other links share such a shingle, which becomes their bucket.
    """
    placed = met.join(labels.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    mixed = placed.groupBy("a").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    centres = labels.select(F.col("node").alias("a"), F.col("component").alias("centre"))
    open_ = stored(placed.join(mixed.select("a"), "a", "left_semi").join(centres, "a", "left")
                   .withColumn("centre", F.coalesce("centre", "a")), "near-duplicates")
    found = stored(_differences(open_.select("a", "b"), sets).join(open_, ["a", "b"])
                   .join(sizes.withColumnRenamed("id", "b"), "b"), "near-duplicates")
    # Similar documents share at least `percent` of 100 of either's shingles. As many as that leaves can be missing from
    # the other, so one of the rarest that many and one more is common to both.
    spread = found.select("a", "b", "n", "component", F.explode("extra").alias("s")).withColumn("bucket", F.xxhash64("a", "s"))
    spread = stored(spread.drop("s"), "near-duplicates")
    rarest = Window.partitionBy("a", "b").orderBy("members", "bucket")
    by_shingle = (spread.join(spread.groupBy("bucket").agg(F.count("*").alias("members")), "bucket")
                  .withColumn("place", F.row_number().over(rarest))
                  .where(f"members > 1 and place <= floor(n * {100 - percent} / 100) + 1").select("bucket", "b", "n", "component"))
    # One of the two is not in the leader's component; it looks up all sizes that leave its overlap large enough.
    least, most = F.ceil(F.col("n") * percent / 100), F.floor(F.col("shared") * (100 + percent) / percent) - F.col("n")
    outside = (found.where(F.col("component") != F.col("centre")).where(least <= most)
               .select("a", "b", "n", "shared", "component", F.explode(F.sequence(least, most)).alias("n2")))
    other = found.select("a", *[F.col(c).alias(f"{c}2") for c in ("b", "n", "shared", "component")])
    close = outside.join(other, ["a", "n2"]).where(f"component <> component2 and (100 + {percent}) * shared2 >= {percent} * (n + n2)")
    pairs = close.select(F.xxhash64(F.least("b", "b2"), F.greatest("b", "b2"), F.lit(1)).alias("bucket"),
                         F.explode(F.array(F.struct("b", "n", "component"), F.struct(
                             F.col("b2").alias("b"), F.col("n2").alias("n"), F.col("component2").alias("component")))).alias("m"))
    return (by_shingle.unionByName(pairs.select("bucket", "m.*").distinct())
            .select("bucket", F.col("b").alias("id"), "n", F.lit(0).cast("long").alias("ties"), "component"))


def group_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group documents linked by chains of pairs that share at least `percent` of 100 of their distinct
    runs of `size` words (space-separated, A-Z lower-cased).

    Returns one row per document: id_column, n_shingles, component_id (the smallest id of its group)
    and kept (whether it is that document). A text with fewer words is one run; a null text or one without words has none
    and stays alone, as does a document with a null id. Rows with one id are one document.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    profiles = stored(map_texts(rows, f"id {kind}, n long, low long, high long, bands array<long>",
                                lambda batch: _profile(batch, size)), "near-duplicates")
    same = ["n", "low", "high"]
    filled = profiles.where("n > 0 and id is not null")
    nodes = filled.groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("first"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("copies", *same, "first.*"), "near-duplicates")
    labels, sets = _link(rows, nodes, size, percent, miss)
    # An id with several texts joins their groups.
    copies = filled.select("id", *same).join(nodes.where("copies > 1").select(*same, F.col("id").alias("node")), same)
    component = labels.withColumnRenamed("node", "id")
    through = copies.select("id", "node").join(labels, "node", "left").select("id", F.coalesce("component", "node").alias("component"))
    component = component.unionByName(through).groupBy("id").agg(F.min("component").alias("component"))
    joined = profiles.select("id", "n").join(component, "id", "left")
    group = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), group.alias("component_id"),
                         F.coalesce(group == F.col("id"), F.lit(True)).alias("kept"))


def _leaders(members: DataFrame) -> DataFrame:
    """The document that each bucket's members meet first: bucket, leader.

    It is the member that shares most buckets, or rather the leader of most of that member's own buckets. A
    large group so meets one centre instead of a different one in each of its buckets.
    """
    top = stored(members.groupBy("bucket").agg(F.max(F.struct("ties", "id")).alias("top")), "near-duplicates")
    led = members.join(top.select(F.col("top.id").alias("id")).distinct(), "id", "left_semi").join(top, "bucket")
    home = (led.groupBy("id", "top").agg(F.count("*").alias("buckets"))
            .groupBy("id").agg(F.max(F.struct("buckets", "top")).alias("home")))
    return top.select("bucket", F.col("top.id").alias("id")).join(home, "id").select("bucket", F.col("home.top.id").alias("leader"))


def _link(rows: DataFrame, nodes: DataFrame, size: int, percent: int, miss: float) -> tuple[DataFrame, DataFrame]:
    """Components of the nodes that have links: node, component."""
    spread = nodes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(spread.join(shared, "bucket"), "near-duplicates")
    busy = members.groupBy("id").agg(F.sum("members").alias("ties"))
    open_ = members.join(busy, "id").select("bucket", "id", "n", "ties", F.col("id").alias("component"))
    kind = nodes.schema["id"].dataType.simpleString()

    def full(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"),
                "shingles": [s.tobytes() for s in shingle_sets(split_words(batch.column("text"), NON_SPACE), size)]}

    # The texts stay where they are unless very many documents share a bucket.
    texts = rows.join(broadcast_bounded(stored(busy.select("id"), "near-duplicates")), "id", "left_semi")
    sets = stored(map_texts(texts.select("id", "text"), f"id {kind}, shingles binary", full), "near-duplicates")
    met = stored(open_.join(_leaders(open_), "bucket").where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
                 .distinct(), "near-duplicates")
    met = stored(_centred(met, sets), "near-duplicates")
    labels = connected_components(_confirm(met, sets, percent, miss))
    open_ = _finer(met, labels, sets, nodes.select("id", "n"), percent)
    for turn in count():
        # Buckets whose remaining members all belong together need no more comparisons.
        mixed = open_.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        open_ = stored(open_.join(mixed.select("bucket"), "bucket", "left_semi"), "near-duplicates")
        if open_.isEmpty():
            return labels, sets
        part = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2 ** min(turn, 20)))
        leaders = (open_.groupBy("bucket", part.alias("part"))
                   .agg(F.max(F.struct("ties", "id", "n", "component")).alias("leader")).select("bucket", "leader"))
        met = open_.join(leaders, "bucket").where(
            f"component <> leader.component and 100 * least(n, leader.n) >= {percent} * greatest(n, leader.n)")
        pairs = met.select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")).distinct()
        links = stored(_confirm(pairs, sets, percent, miss), "near-duplicates")
        # A leader has met every other member of its bucket and leaves it.
        open_ = open_.join(leaders.select("bucket", F.col("leader.id").alias("id")), ["bucket", "id"], "left_anti")
        if not links.isEmpty():
            known = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
            labels = connected_components(links.unionByName(known))
            open_ = (open_.drop("component").join(labels.withColumnRenamed("node", "id"), "id", "left")
                     .select("bucket", "id", "n", "ties", F.coalesce("component", "id").alias("component")))
